"""End-to-end tests that run the jobs through the CLI."""

import json
from datetime import datetime

import pytest

from mailgauge.cli import main
from mailgauge.jobs import landing
from mailgauge.jobs.joined_table import JoinedTable
from mailgauge.operators.summaries import RURAL_URBAN
from mailgauge.plans.catalog import discover_queries
from mailgauge.schemas import OBJECT_COLUMNS
from mailgauge.sources.summary_folders import read_summary
from mailgauge.streaming.aggregates import weekly_rates_table
from mailgauge.streaming.rows import read_distinct_rows
from mailgauge.streaming.watchlist import watchlist_table
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import (
    HEADER,
    URBAN_ZIP,
    ExtractRow,
    csv_line,
    write_extract_files,
    delete_checkpoint_commit,
    write_lines,
    write_zip_list,
)

RURAL = ExtractRow(score=0.5)
URBAN = ExtractRow(orgn_zip_5=URBAN_ZIP, overall_moe=0.04)


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def store(tmp_path):
    write_extract_files(
        tmp_path / "store",
        [
            RURAL,
            URBAN,
            ExtractRow(score=None),
            RURAL._replace(file_name="extract_v2/2.gz"),
        ],
    )
    return tmp_path / "store"


@pytest.fixture
def zip_list(store):
    return write_zip_list(store / "zips/rural_zips.csv")


def test_list_describes_every_query(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(":")[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_analyse_prints_reports_and_overwrites_joined_table(
    spark, store, zip_list, tmp_path, capsys
):
    run("analyse", store, zip_list, tmp_path / "joined")
    report_names = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert [name for name in report_names if name != "report"] == [
        "rural_urban"
    ] * 2 + ["mail_type"] * 2 + ["worst_districts"]
    run("analyse", store, zip_list, tmp_path / "joined", "--max-margin", 0.02)
    assert_same_rows(spark.read.parquet(str(tmp_path / "joined")), [(*RURAL, "Yes")])


def test_failed_rerun_preserves_joined_table(spark, store, zip_list, tmp_path):
    run("analyse", store, zip_list, tmp_path / "joined")
    write_lines(store / "extract3.gz", [f"{HEADER},route", f"{csv_line(RURAL[1:])},7"])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run("analyse", store, zip_list, tmp_path / "joined")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "joined")), [(*RURAL, "Yes"), (*URBAN, "No")]
    )

    spark.createDataFrame([("extract3.gz",)], "object_name string").write.parquet(
        str(tmp_path / "inventory")
    )
    run(
        "analyse",
        store,
        zip_list,
        tmp_path / "joined",
        "--inventory",
        tmp_path / "inventory",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "joined")),
        [("extract3.gz", *RURAL[1:], "7", "Yes")],
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [("analyse", "."), ("land", "extracts.parquet"), ("stream", "rows")],
)
def test_jobs_with_quarantine_handle_schema_drift_and_malformed_lines(
    spark, tmp_path, command, table
):
    # The truncated line is synthetic.
    write_lines(
        tmp_path / "in/extract1.gz",
        [f"{HEADER},Route", f"{csv_line(RURAL[1:])},7", "01001,200"],
    )
    write_lines(
        tmp_path / "in/extract2.gz", ["OVERALL_MOE,Score,orgn_zip_5", "1e-2,0.7,1001"]
    )
    zip_args = ["--rural-zips"] * (command == "land") + [
        write_zip_list(tmp_path / "zips.csv")
    ]
    run(
        command,
        tmp_path / "in",
        *zip_args,
        tmp_path / "out",
        "--quarantine",
        tmp_path / "broken",
    )
    rows = spark.read.parquet(str(tmp_path / "out" / table)).orderBy("score").collect()
    assert [row.score for row in rows] == [0.5, 0.7]
    assert command == "land" or [row.added for row in rows] == [{"route": "7"}, {}]
    (quarantined_row,) = spark.read.parquet(str(tmp_path / "broken")).collect()
    assert quarantined_row[:4] == ("extract1.gz", 3, "01001,200", "field_count")


def test_rebuild_uses_stored_classification_and_new_margin(
    spark, store, zip_list, tmp_path
):
    run("update", store)
    run(
        "zips",
        write_zip_list(tmp_path / "revised.csv", [("1001", "No")]),
        tmp_path / "zips",
    )
    run("rebuild", store, "--zip-table", tmp_path / "zips", "--max-margin", 0.02)
    assert_same_rows(
        read_summary(spark, str(store / "results"), RURAL_URBAN),
        [("No", 2, 0.5, 3.0, 0.95)],
    )


def test_append_relabel_compact_and_restore(spark, store, zip_list, tmp_path):
    table = JoinedTable(spark, str(tmp_path / "table"))
    run("append", store, table.path)
    run(
        "relabel",
        table.path,
        write_zip_list(tmp_path / "revised.csv", [("1001", "No")]),
    )
    run("compact", table.path)
    assert_same_rows(table.read().select("rural_urban"), [("No",), ("No",), (None,)])
    run("restore", table.path, 1)
    assert_same_rows(table.read().select("rural_urban"), [("Yes",), ("Yes",), ("No",)])


def test_update_retract_and_panels(spark, store, zip_list, tmp_path):
    run("update", store, "--zip-list", zip_list, "--retractable")
    (store / "extract_v2/2.gz").unlink()
    run("retract", store)
    run("panels", store / "results", tmp_path / "panels", "--districts", 5)
    metrics = spark.read.csv(str(tmp_path / "panels/key_figures"), header=True).first()
    assert (metrics.rural_pct, metrics.higher, metrics.total_records) == (
        "50.0",
        "Urban higher",
        "2",
    )


@pytest.mark.parametrize("tracked", [False, True])
def test_worklist_sorts_by_file_number_then_index_position(spark, tmp_path, tracked):
    paths = ["extract10.gz", "z2.gz", "readme", "a2.gz", "extract3.gz"]
    index_path = write_lines(
        tmp_path / "index.json",
        [json.dumps([{"path": path, "size": 1} for path in paths], indent=1)],
    )
    if tracked:
        write_lines(tmp_path / "tracker.txt", ["extract3.gz", "", "z2.gz "])
    run("worklist", index_path, tmp_path / "tracker.txt", tmp_path / "out")
    expected = [
        "readme",
        "z2.gz",
        "a2.gz",
        *([] if tracked else ["extract3.gz"]),
        "extract10.gz",
    ]
    worklist_df = spark.read.csv(str(tmp_path / "out"), header=True)
    assert_same_rows(
        worklist_df.selectExpr("int(position)", "path"), enumerate(expected, start=1)
    )


def test_raw_parses_each_file_with_its_own_header(spark, zip_list, tmp_path):
    # The truncated line is synthetic.
    write_lines(tmp_path / "raw/a.gz", [HEADER, csv_line(RURAL[1:]), "", "01001,200"])
    write_lines(
        tmp_path / "raw/b.gz", ["OVERALL_MOE,Score,orgn_zip_5", "1e-2,0.7,1001"]
    )
    run("raw", tmp_path / "raw", zip_list, tmp_path / "out")
    assert_same_rows(
        read_summary(spark, str(tmp_path / "out"), RURAL_URBAN),
        [("Yes", 2, 0.6, 3.0, 0.95)],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")),
        [("a.gz", 4, "01001,200", "field_count")],
    )


@pytest.mark.usefixtures("spark")
def test_zips_prints_action_counts(zip_list, tmp_path, capsys):
    run("zips", zip_list, tmp_path / "zips")
    assert "|insert|3|" in capsys.readouterr().out.replace(" ", "")


def test_stream_processes_available_files_and_stops(spark, store, zip_list, tmp_path):
    run("stream", store, zip_list, tmp_path / "out", "--kind", "distinct")
    assert_same_rows(
        read_distinct_rows(spark, str(tmp_path / "out")), [RURAL[1:], URBAN[1:]]
    )


@pytest.mark.parametrize("kind", ["distinct", "weekly", "watchlist"])
def test_streams_handle_schema_drift_malformed_lines_and_batch_replay(
    spark, zip_list, tmp_path, kind
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    command = [
        "stream",
        input_dir,
        zip_list,
        output_dir,
        "--kind",
        kind,
        "--quarantine",
        tmp_path / "broken",
    ]
    # The truncated line is synthetic.
    write_lines(
        input_dir / "extract1.gz",
        [f"{HEADER},Route", *[f"{csv_line(RURAL[1:])},7"] * 2, "01001,200"],
    )
    run(*command)
    delete_checkpoint_commit(tmp_path / "out/parsed", 0)
    reordered_records = [
        HEADER.upper().split(",")[::-1],
        RURAL._replace(score=0.8)[:0:-1],
    ]
    write_lines(input_dir / "extract2.gz", list(map(csv_line, reordered_records)))
    run(*command)

    if kind == "distinct":
        assert_same_rows(
            read_distinct_rows(spark, output_dir).select("score"), [(0.5,), (0.8,)]
        )
    elif kind == "weekly":
        assert_same_rows(
            weekly_rates_table(spark, output_dir).read().select("records", "avg_score"),
            [(3, 0.6)],
        )
    else:
        assert_same_rows(
            watchlist_table(spark, output_dir)
            .read()
            .select("latest_records", "latest_score"),
            [(3, 0.6)],
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "broken")).select("file_name", "line_no"),
        [("extract1.gz", 4)],
    )


def test_land_with_inventory_skips_file_listing(
    spark, store, zip_list, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "list_extracts", made_up.failing)
    latest = ("extract_v2/2.gz", 70, datetime(2025, 1, 2))
    objects = [
        latest,
        ("extract_v2/2.gz", 90, datetime(2025, 1, 1)),
        ("notes.txt", 5, datetime(2025, 1, 1)),
    ]
    made_up.make_df(spark, objects, OBJECT_COLUMNS).write.parquet(
        str(tmp_path / "inventory")
    )
    run("land", store, tmp_path / "tables", "--inventory", tmp_path / "inventory")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "tables/bucket_objects.parquet")), [latest]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "tables/extracts.parquet")),
        [(latest[0], *RURAL[1:])],
    )


def test_named_query_runs_on_landed_tables(spark, store, zip_list, tmp_path):
    run("land", store, tmp_path / "tables", "--rural-zips", zip_list)
    run("query", "ingest_counts", tmp_path / "tables", "--save", tmp_path / "counts")
    assert_same_rows(spark.read.parquet(str(tmp_path / "counts")), [(4, 0, 1, 0, 3, 0)])
    with pytest.raises(SystemExit):
        run(
            "query",
            "ingest_counts",
            tmp_path / "tables",
            "--output",
            tmp_path / "unused",
        )
