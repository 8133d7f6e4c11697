import os
from functools import partial

import pytest

from mailgauge.operators import lookup
from mailgauge.operators.classification import build_flag_lookup
from mailgauge.schemas import TABLE_SCHEMAS, ZIP_LIST_COLUMNS
from mailgauge.session import create_session, run_concurrently
from tests import made_up
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            # A task may fail once, as it does on a cluster when its executor is lost.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            # For many short queries, the optimising compiler and the parallel collector cost more than they gain.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def data_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_tables():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def tables(request):
    """Each of the three folders of tables in turn."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(params=["sample", "odd"])
def filled_tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="session")
def compare_on_all_tables(spark, sample_tables, odd_tables, empty_tables):
    """Compare a query with a statement on the three folders, each in a session of its own."""

    def compare(query, statement):
        def on(folder):
            assert_matches_sql(query(spark.newSession(), folder), statement, folder)

        folders = [sample_tables, odd_tables, empty_tables]
        if query.__name__.startswith("stream_"):
            # PySpark's first foreachBatch must not be set up from several threads at once.
            on(folders.pop())
        run_concurrently(spark, [partial(on, folder) for folder in folders])

    return compare


@pytest.fixture(scope="session")
def flags(spark):
    return build_flag_lookup(made_up.make_df(spark, made_up.ZIP_LIST, ZIP_LIST_COLUMNS))


@pytest.fixture
def nothing_fits(monkeypatch):
    """Every lookup table counts as too large to broadcast."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", -1)
