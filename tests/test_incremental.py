"""Integration tests for the summary store: incremental loads, restarts, corrupt state, retractions and refresh."""

import json
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext

from mailgauge.jobs.file_log import FileLog
from mailgauge.jobs.incremental import (
    FILE_TOTALS_FOLDER,
    LOG_FOLDER,
    ZIP_LIST_FILE,
    SummaryStore,
    UnweightedSummaryStore,
    run_update,
)
from mailgauge.jobs.refresh import refresh
from mailgauge.operators.classification import build_flag_lookup
from mailgauge.operators.cleaning import SKIP_NAN
from mailgauge.operators.summaries import MAILTYPE, MAIN_SUMMARIES, RURAL_URBAN
from mailgauge.schemas import PATH_COLUMNS, ZIP_LIST_COLUMNS
from mailgauge.sources.deliveries import FolderExtractSource, TableExtractSource
from mailgauge.sources.stamps import CorruptStateError
from tests.comparing import assert_same_rows, get_file_mtimes
from tests.made_up import (
    HEADER,
    NAN,
    URBAN_ZIP,
    ZIP_LIST,
    ExtractRow,
    write_extract_files,
    failing,
    make_df,
    write_lines,
    write_zip_list,
)

FIRST_FILE_ROWS = [ExtractRow("extract1.gz", score=1.0)] * 3
SECOND_FILE_ROWS = [
    ExtractRow("extract_v2/2.gz", score=0.6),
    ExtractRow("extract_v2/2.gz", orgn_zip_5="-1"),
]
THIRD_FILE_ROWS = [ExtractRow("extract3.gz", score=0.4)]


def make_extract_source(spark, rows):
    return TableExtractSource(
        make_df(spark, rows), make_df(spark, [row[:1] for row in rows], PATH_COLUMNS)
    )


def assert_publishes(store, record_count, avg_score):
    assert_same_rows(
        store.published().select("records", "avg_score"),
        [(record_count, avg_score)] * len(store.kinds),
    )


def merge_without_log_commit(store, source, flags):
    store.merge(store.log.plan_additions(source.files()), source, flags)


def test_update_reads_only_new_files_and_weights_by_row_count(spark, tmp_path):
    store = SummaryStore(spark, str(tmp_path), MAIN_SUMMARIES)
    write_zip_list(tmp_path / ZIP_LIST_FILE)
    write_extract_files(tmp_path, FIRST_FILE_ROWS)
    run_update(spark, store.root, kinds=store.kinds)

    (tmp_path / "extract1.gz").write_bytes(
        b"made-up damage that would fail a second reading"
    )
    write_extract_files(tmp_path, SECOND_FILE_ROWS)
    write_lines(tmp_path / "extract_empty.gz", [HEADER])
    result = run_update(spark, store.root, kinds=store.kinds)
    assert (result.new_files, result.rows_read) == (2, 2)
    assert_publishes(store, 4, 0.9)
    assert_same_rows(
        store.log.read(),
        [("extract1.gz",), ("extract_v2/2.gz",), ("extract_empty.gz",)],
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert run_update(spark, store.root, kinds=store.kinds).new_files == 0
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("offered", "rows_read", "records", "avg_score"),
    [
        (FIRST_FILE_ROWS + SECOND_FILE_ROWS, 0, 4, 0.9),
        (FIRST_FILE_ROWS + SECOND_FILE_ROWS + THIRD_FILE_ROWS, 3, 5, 0.8),
        (FIRST_FILE_ROWS, 0, 3, 1.0),
    ],
    ids=["same files", "more files", "files gone"],
)
def test_restart_counts_each_file_exactly_once(
    spark, flags, tmp_path, offered, rows_read, records, avg_score
):
    store = SummaryStore(spark, str(tmp_path), [RURAL_URBAN])
    store.update(make_extract_source(spark, FIRST_FILE_ROWS), flags)
    merge_without_log_commit(
        store, make_extract_source(spark, FIRST_FILE_ROWS + SECOND_FILE_ROWS), flags
    )
    assert (
        store.update(make_extract_source(spark, offered), flags).rows_read == rows_read
    )
    assert_publishes(store, records, avg_score)
    assert_same_rows(store.log.read(), {row[:1] for row in offered})


def test_task_retries_do_not_double_count_rows(spark, flags, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    store = SummaryStore(spark, str(tmp_path), [RURAL_URBAN])
    source = make_extract_source(spark, FIRST_FILE_ROWS + SECOND_FILE_ROWS)
    flaky_df = source.rows.coalesce(2).mapInArrow(
        fail_first_attempt, source.rows.schema
    )
    assert store.update(replace(source, rows=flaky_df), flags).rows_read == 5
    assert_publishes(store, 4, 0.9)


# Synthetic examples of log corruption.
@pytest.mark.parametrize(
    "text", ['["extract1.gz", "extr', '{"path": "extract1.gz"}', "[null]", ""]
)
def test_corrupt_log_raises_instead_of_reading_as_empty(spark, tmp_path, text):
    (tmp_path / "log.json").write_text(text)
    with pytest.raises(CorruptStateError):
        FileLog(spark, str(tmp_path / "log")).read()


def test_corrupt_totals_or_changed_rules_fail_before_writing(spark, flags, tmp_path):
    store = SummaryStore(spark, str(tmp_path), [RURAL_URBAN])
    store.update(make_extract_source(spark, FIRST_FILE_ROWS), flags)
    with pytest.raises(CorruptStateError, match="NaN skipped"):
        replace(store, rules=SKIP_NAN).update(
            make_extract_source(spark, SECOND_FILE_ROWS), flags
        )
    with pytest.raises(ValueError, match="exact summaries"):
        UnweightedSummaryStore(spark, store.root, store.kinds).update(
            make_extract_source(spark, SECOND_FILE_ROWS), flags
        )
    next(tmp_path.glob("_state/**/part-*.parquet")).write_bytes(b"")
    with pytest.raises(CorruptStateError, match="bytes"):
        store.update(make_extract_source(spark, SECOND_FILE_ROWS), flags)
    assert_publishes(store, 3, 1.0)


def test_corrupt_summary_raises_and_can_be_republished_from_totals(
    spark, flags, tmp_path
):
    store = SummaryStore(spark, str(tmp_path), [RURAL_URBAN])
    store.update(make_extract_source(spark, FIRST_FILE_ROWS), flags)
    next(tmp_path.glob("results/*/part-*.csv")).write_text("cut off")
    with pytest.raises(CorruptStateError, match="results"):
        store.update(make_extract_source(spark, SECOND_FILE_ROWS), flags)
    (tmp_path / "results/_STAMP").unlink()
    assert (
        store.update(make_extract_source(spark, FIRST_FILE_ROWS), flags).rows_read == 0
    )
    assert_publishes(store, 3, 1.0)


def test_update_with_quarantine_handles_schema_drift_and_malformed_lines(
    spark, flags, tmp_path
):
    write_extract_files(tmp_path, FIRST_FILE_ROWS)
    # The non-numeric score is synthetic.
    write_lines(
        tmp_path / "extract2.gz",
        ["score,ORGN_ZIP_5,overall_moe", "0.6,1001,0.01", "high,1001,0.01"],
    )
    store = SummaryStore(spark, str(tmp_path), [RURAL_URBAN])
    quarantine_path = str(tmp_path / "quarantine")
    store.update(
        FolderExtractSource(spark, store.root, quarantine=quarantine_path), flags
    )
    assert_publishes(store, 4, 0.9)
    assert_same_rows(
        spark.read.parquet(quarantine_path).drop("portion"),
        [("extract2.gz", 3, "high,1001,0.01", "number")],
    )


def test_retract_removes_file_from_summaries_and_log(spark, flags, tmp_path):
    store = SummaryStore(spark, str(tmp_path), [RURAL_URBAN], retractable=True)
    bad_file_rows = [
        ExtractRow("extract9.gz", score=NAN),
        ExtractRow("extract9.gz", orgn_zip_5=URBAN_ZIP),
    ]
    store.update(make_extract_source(spark, FIRST_FILE_ROWS + bad_file_rows), flags)
    current_files_df = make_extract_source(
        spark, FIRST_FILE_ROWS + THIRD_FILE_ROWS
    ).files()
    assert store.retract(current_files_df).count() == 2
    assert_publishes(store, 3, 1.0)
    assert_same_rows(store.log.read(), [("extract1.gz",)])

    mtimes_before = get_file_mtimes(tmp_path)
    assert store.retract(current_files_df).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_unweighted_merge_extends_external_summaries_across_restart(
    spark, flags, tmp_path
):
    write_lines(tmp_path / f"{LOG_FOLDER}.json", [json.dumps(["extract1.gz"])])
    header = "rural_urban,total_records,avg_score,avg_days,avg_score_plus_1"
    write_lines(
        tmp_path / "results/rural_urban_summary/part-0.csv",
        [header, "Yes,1000,1.0,3.0,"],
    )
    with pytest.raises(CorruptStateError, match="lost some"):
        UnweightedSummaryStore(spark, str(tmp_path), MAIN_SUMMARIES).update(
            make_extract_source(spark, SECOND_FILE_ROWS), flags
        )

    store = UnweightedSummaryStore(spark, str(tmp_path), [RURAL_URBAN])
    merge_without_log_commit(
        store, make_extract_source(spark, FIRST_FILE_ROWS + SECOND_FILE_ROWS), flags
    )
    store.update(
        make_extract_source(
            spark, FIRST_FILE_ROWS + SECOND_FILE_ROWS + THIRD_FILE_ROWS
        ),
        flags,
    )
    assert_publishes(store, 1002, (1.0 + 0.5) / 2)


def test_received_files_are_counted_and_logged_once(spark, flags, tmp_path):
    log_path = write_lines(
        tmp_path / f"{LOG_FOLDER}.json",
        [json.dumps(["extract1.gz", "gone.gz", "gone.gz"])],
    )
    write_extract_files(tmp_path, FIRST_FILE_ROWS + SECOND_FILE_ROWS)
    write_lines(tmp_path / "extract0.gz", [HEADER])
    store = UnweightedSummaryStore(spark, str(tmp_path), [RURAL_URBAN])
    source = FolderExtractSource(spark, str(tmp_path))
    expected = {
        "extract1.gz": None,
        "gone.gz": None,
        "extract_v2/2.gz": 2,
        "extract0.gz": 0,
    }
    receipts_df = store.receipts(store.update(source, flags))
    assert_same_rows(
        receipts_df,
        [
            (path, row_count is not None, row_count)
            for path, row_count in expected.items()
        ],
    )
    # Simulate a crash between committing the log and writing its JSON copy.
    Path(log_path).write_text("[")
    assert_same_rows(
        store.receipts(store.update(source, flags)),
        [(path, False, None) for path in expected],
    )
    assert sorted(json.loads(Path(log_path).read_text())) == sorted(expected)


@pytest.mark.parametrize(
    "runs",
    [[FIRST_FILE_ROWS], [FIRST_FILE_ROWS, SECOND_FILE_ROWS]],
    ids=["first version", "later version"],
)
def test_empty_or_missing_log_commit_marker_fails_before_writing(
    spark, flags, tmp_path, runs
):
    store = SummaryStore(spark, str(tmp_path), [RURAL_URBAN])
    for rows in runs:
        store.update(make_extract_source(spark, rows), flags)
    marker_path = tmp_path / LOG_FOLDER / f"slot-{len(runs) - 1}/_STAMP"
    for corrupt_marker in (partial(marker_path.write_text, ""), marker_path.unlink):
        corrupt_marker()
        mtimes_before = get_file_mtimes(tmp_path)
        with pytest.raises(CorruptStateError, match="lost its version"):
            store.update(make_extract_source(spark, THIRD_FILE_ROWS), flags)
        assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("kind", [SummaryStore, UnweightedSummaryStore])
def test_interrupted_first_run_can_be_restarted(spark, flags, tmp_path, kind):
    store = kind(spark, str(tmp_path), [RURAL_URBAN])
    merge_without_log_commit(store, make_extract_source(spark, FIRST_FILE_ROWS), flags)
    store.update(make_extract_source(spark, FIRST_FILE_ROWS + SECOND_FILE_ROWS), flags)
    assert_publishes(store, 4, 0.9)


def test_merges_summaries_in_default_csv_dialect_without_log(spark, flags, tmp_path):
    product = 'Parcel "Select", a\\b'
    schema = "prodt string, rural_urban string, records long, avg_score double"
    existing_df = spark.createDataFrame([(product, "Yes", 1000, 1.0)], schema)
    existing_df.write.csv(str(tmp_path / "results/mailtype_summary"), header=True)
    store = UnweightedSummaryStore(spark, str(tmp_path), [MAILTYPE])
    for file_name in ("extract1.gz", "extract2.gz"):
        store.update(
            make_extract_source(
                spark, [ExtractRow(file_name, prodt=product, score=0.2)]
            ),
            flags,
        )
    assert_same_rows(
        store.published().select("name", "records", "avg_score"), [(product, 1002, 0.4)]
    )


def test_update_with_inventory_skips_file_listing(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("mailgauge.sources.deliveries.list_extracts")
    write_zip_list(tmp_path / ZIP_LIST_FILE)
    write_extract_files(tmp_path, FIRST_FILE_ROWS + SECOND_FILE_ROWS + THIRD_FILE_ROWS)
    inventory_df = make_df(
        spark,
        [("extract1.gz",), ("extract_v2/2.gz",), ("notes.txt",)],
        {"object_name": "string"},
    )
    run_update(spark, str(tmp_path), kinds=[RURAL_URBAN], listing=inventory_df)
    assert_publishes(SummaryStore(spark, str(tmp_path), [RURAL_URBAN]), 4, 0.9)


def test_retract_rewrites_only_affected_load_partitions(spark, flags, tmp_path):
    store = SummaryStore(spark, str(tmp_path), [RURAL_URBAN], retractable=True)
    file_totals_dir = tmp_path / FILE_TOTALS_FOLDER
    store.update(make_extract_source(spark, FIRST_FILE_ROWS), flags)
    first_load_mtimes = get_file_mtimes(file_totals_dir)
    store.update(make_extract_source(spark, SECOND_FILE_ROWS + THIRD_FILE_ROWS), flags)
    store.retract(
        make_extract_source(spark, FIRST_FILE_ROWS + SECOND_FILE_ROWS).files()
    )
    assert first_load_mtimes.items() < get_file_mtimes(file_totals_dir).items()
    assert_same_rows(
        spark.read.parquet(str(file_totals_dir / "load=3")).select("file_name"),
        [("extract_v2/2.gz",)],
    )
    assert_publishes(store, 4, 0.9)

    store.update(make_extract_source(spark, THIRD_FILE_ROWS), flags)
    store.retract(make_extract_source(spark, THIRD_FILE_ROWS).files())
    assert_publishes(store, 1, 0.4)


def test_rebuild_migrates_existing_store_and_archives_old_results(
    spark, flags, tmp_path, monkeypatch
):
    log_path = tmp_path / f"{LOG_FOLDER}.json"
    write_lines(log_path, [json.dumps(["extract1.gz", "extract1.gz", "extract8.gz"])])
    write_lines(
        tmp_path / "results/rural_urban_summary/part-0.csv", ["made-up nonsense"]
    )
    write_extract_files(tmp_path, FIRST_FILE_ROWS + SECOND_FILE_ROWS)
    store = SummaryStore(spark, str(tmp_path), [RURAL_URBAN])
    source = FolderExtractSource(spark, str(tmp_path))
    with pytest.raises(CorruptStateError, match="Rebuild"):
        store.update(source, flags)

    state_before = get_file_mtimes(tmp_path / "results"), log_path.read_text()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileLog, "commit", failing)
        store.rebuild(source, flags)
    assert (get_file_mtimes(tmp_path / "results"), log_path.read_text()) == state_before

    archive_path = store.rebuild(source, flags)
    assert_publishes(store, 3, 1.0)
    assert get_file_mtimes(Path(archive_path, "results")) == state_before[0]
    assert_same_rows(
        spark.read.parquet(f"{archive_path}/missing_files"), [("extract8.gz",)]
    )
    assert store.update(source, flags).rows_read == 2
    assert_publishes(store, 4, 0.9)
    assert json.loads(log_path.read_text()) == ["extract1.gz", "extract_v2/2.gz"]


def test_revised_zip_list_is_rejected_until_rebuild(spark, flags, tmp_path):
    store = SummaryStore(spark, str(tmp_path), [RURAL_URBAN])
    source = make_extract_source(spark, FIRST_FILE_ROWS + SECOND_FILE_ROWS)
    reordered_flags = build_flag_lookup(
        make_df(spark, ZIP_LIST[:0:-1], ZIP_LIST_COLUMNS)
    )
    revised_flags = build_flag_lookup(
        make_df(spark, [("1001", "No")], ZIP_LIST_COLUMNS)
    )
    merge_without_log_commit(
        store, make_extract_source(spark, FIRST_FILE_ROWS), revised_flags
    )
    store.update(make_extract_source(spark, FIRST_FILE_ROWS), flags)
    mtimes_before = get_file_mtimes(tmp_path)
    store.update(make_extract_source(spark, FIRST_FILE_ROWS), reordered_flags)
    with pytest.raises(CorruptStateError, match="ZIP edition"):
        store.update(source, revised_flags)
    assert get_file_mtimes(tmp_path) == mtimes_before

    store.rebuild(source, revised_flags)
    store.update(source, revised_flags)
    assert_same_rows(store.published().select("rural_urban", "records"), [("No", 4)])


def test_refresh_writes_all_panels_and_is_idempotent(spark, flags, tmp_path):
    store = SummaryStore(spark, str(tmp_path))
    source = make_extract_source(spark, FIRST_FILE_ROWS + SECOND_FILE_ROWS)
    assert_same_rows(
        refresh(store, source, flags),
        [("before", 0, 0, None, None, None), ("after", 2, 4, 90.0, None, "North")],
    )
    assert len(list(tmp_path.glob("results/*_summary/_SUCCESS"))) == 5
    assert len(list(tmp_path.glob("dashboard/*/_SUCCESS"))) == 6
    panel_df = spark.read.csv(
        str(tmp_path / "dashboard/sending_vs_receiving"), header=True, inferSchema=True
    )
    assert_same_rows(
        panel_df,
        [
            ("Sending (Origin)", "Rural", 4, 90.0),
            ("Receiving (Destination)", "Urban", 4, 90.0),
        ],
    )

    mtimes_before = get_file_mtimes(tmp_path)
    refresh(store, source, flags)
    assert get_file_mtimes(tmp_path) == mtimes_before
