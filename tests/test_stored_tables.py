"""Test that incremental table updates apply the expected changes and preserve all other data."""

from collections import Counter
from datetime import date, datetime

import pytest

from mailgauge.jobs.current_scores import CurrentScores
from mailgauge.jobs.joined_table import JoinedTable
from mailgauge.jobs.mergeable_states import DailyTotals, LaneSketches
from mailgauge.jobs.zip_table import ZipTable
from mailgauge.operators.classification import build_flag_lookup
from mailgauge.operators.sketches import estimate_cumulative_lanes
from mailgauge.operators.summaries import RURAL_URBAN
from mailgauge.plans.maintenance import joined_table_compaction
from mailgauge.schemas import JOINED_COLUMNS, ZIP_LIST_COLUMNS
from mailgauge.sources.deliveries import FolderExtractSource
from mailgauge.sources.snapshots import SnapshotStore
from mailgauge.sources.stamps import CorruptStateError
from mailgauge.sources.summary_folders import read_summary
from tests.comparing import assert_same_rows, get_file_mtimes, rows_of, fetch_sql_rows
from tests.made_up import (
    RURAL_ZIP,
    URBAN_ZIP,
    ExtractRow,
    write_extract_files,
    failing,
    make_df,
    week,
)


def arrived(spark, *rows_and_days):
    """Build a DataFrame of rural rows from (row, day) pairs, with ``arrived_at`` on that day of January 2025."""
    rows = [(*row, "Yes", datetime(2025, 1, day)) for row, day in rows_and_days]
    return make_df(spark, rows, {**JOINED_COLUMNS, "arrived_at": "timestamp_ntz"})


def test_late_rows_are_appended_once_without_rewriting_existing_files(
    spark, flags, tmp_path, monkeypatch
):
    initial_rows = [ExtractRow(period_start=week(0)), ExtractRow(period_start=week(1))]
    late_rows = [
        ExtractRow("extract2.gz", period_start=week(0)),
        ExtractRow("extract3.gz", period_start=None),
    ]
    table = JoinedTable(spark, str(tmp_path / "table"))
    source = FolderExtractSource(spark, str(tmp_path / "in"), files_per_portion=1)
    write_extract_files(tmp_path / "in", initial_rows)
    table.add_new_files(source, flags)
    mtimes_before = get_file_mtimes(tmp_path / "table/rows")

    write_extract_files(tmp_path / "in", late_rows)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SnapshotStore, "publish", failing)
        table.add_new_files(source, flags)
    assert table.read().count() == len(initial_rows)

    table.add_new_files(source, flags)
    table.add_new_files(source, flags)
    assert_same_rows(table.read(), [(*row, "Yes") for row in initial_rows + late_rows])
    assert mtimes_before.items() < get_file_mtimes(tmp_path / "table/rows").items()


def test_relabel_updates_only_flags(spark, flags, tmp_path):
    reclassified_row = ExtractRow(orgn_zip_5="1001", period_start=None)
    unmatched_row = ExtractRow(orgn_zip_5=URBAN_ZIP)
    table = JoinedTable(spark, str(tmp_path / "table"))
    results_path = str(tmp_path / "results")
    table.start_from(
        make_df(spark, [reclassified_row, reclassified_row, unmatched_row]), flags
    )
    table.relabel(
        build_flag_lookup(make_df(spark, [(RURAL_ZIP, "No")], ZIP_LIST_COLUMNS)),
        results_path,
    )
    assert_same_rows(
        table.read(),
        [(*reclassified_row, "No"), (*reclassified_row, "No"), (*unmatched_row, None)],
    )
    summary_df = read_summary(spark, results_path, RURAL_URBAN)
    assert_same_rows(
        summary_df.select("rural_urban", "total_records"), [("No", 2), (None, 1)]
    )


def test_upsert_keeps_latest_file_regardless_of_merge_order(spark, tmp_path):
    scores = CurrentScores(spark, str(tmp_path / "scores"))
    scores.upsert(
        arrived(
            spark,
            *[
                (ExtractRow("b", period_start=period), 2)
                for period in (week(0), week(1), None)
            ],
        )
    )
    unaffected_files = {
        file for file in scores.read().inputFiles() if str(week(1)) in file
    }
    older_row = ExtractRow("a", orgn_zip_5="1001", score=0.1)
    newer_row = ExtractRow("c", period_start=None, score=0.5)
    for _ in range(2):
        scores.upsert(arrived(spark, (older_row, 1), (newer_row, 3), (newer_row, 3)))
    assert_same_rows(
        scores.read().select("period_start", "file_name", "records", "avg_score"),
        [(week(0), "b", 1, 0.9), (week(1), "b", 1, 0.9), (None, "c", 2, 0.5)],
    )
    assert (
        unaffected_files
        and {file for file in scores.read().inputFiles() if str(week(1)) in file}
        == unaffected_files
    )


def test_upsert_scans_input_once_and_is_atomic(spark, tmp_path, monkeypatch):
    scores = CurrentScores(spark, str(tmp_path))
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = arrived(spark, (ExtractRow("a"), 1))
    scores.upsert(df.mapInArrow(count_scanned_rows, df.schema))
    assert rows_scanned.value == 1
    monkeypatch.setattr(SnapshotStore, "publish", failing)
    with pytest.raises(OSError):
        scores.upsert(arrived(spark, (ExtractRow("b", score=0.1), 2)))
    assert_same_rows(scores.read().select("file_name", "avg_score"), [("a", 0.9)])


def test_versions_survive_failures_and_can_be_restored(
    spark, flags, tmp_path, monkeypatch
):
    first_row = ExtractRow()
    second_row = ExtractRow("extract2.gz")
    table = JoinedTable(spark, str(tmp_path / "table"))
    source = FolderExtractSource(spark, str(tmp_path / "in"))
    revised_flags = build_flag_lookup(
        make_df(spark, [(RURAL_ZIP, "No")], ZIP_LIST_COLUMNS)
    )
    for row in (first_row, second_row):
        write_extract_files(tmp_path / "in", [row])
        table.add_new_files(source, flags)
    snapshot_df = table.read()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SnapshotStore, "publish", failing)
        table.relabel(revised_flags, str(tmp_path / "results"))
    assert_same_rows(table.read(), [(*first_row, "Yes"), (*second_row, "Yes")])

    table.relabel(revised_flags, str(tmp_path / "results"))
    assert table.restore(1) == 4
    table.add_new_files(source, flags)
    assert_same_rows(table.read(), snapshot_df)
    assert_same_rows(table.read(3), [(*first_row, "No"), (*second_row, "No")])
    assert_same_rows(table.read(4), [(*first_row, "Yes")])
    with pytest.raises(ValueError, match="no version 6"):
        table.read(6)


@pytest.mark.parametrize(
    "lost", ["rows/*/*/part-*", "versions/1.json", "current/*/_STAMP"]
)
def test_reading_corrupt_version_raises(spark, flags, tmp_path, lost):
    table = JoinedTable(spark, str(tmp_path))
    table.start_from(make_df(spark, [ExtractRow()]), flags)
    next(tmp_path.glob(lost)).unlink()
    with pytest.raises(CorruptStateError):
        table.read()


def test_compaction_preserves_rows_and_skips_compacted_partitions(
    spark, flags, tmp_path, monkeypatch
):
    rows = [
        ExtractRow(f"extract{i}.gz", period_start=period)
        for i in range(3)
        for period in (week(0), week(0), None)
    ]
    rows.append(ExtractRow("extract0.gz", period_start=week(1)))
    write_extract_files(tmp_path / "in", rows)
    table = JoinedTable(spark, str(tmp_path / "table"))
    table.add_new_files(
        FolderExtractSource(spark, str(tmp_path / "in"), files_per_portion=1), flags
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SnapshotStore, "publish", failing)
        table.compact(rows_per_file=4)
    assert table.files_by_week() == {str(week(0)): 3, str(week(1)): 1, None: 3}

    table.compact(rows_per_file=4)
    assert_same_rows(table.read(), [(*row, "Yes") for row in rows])
    assert table.files_by_week() <= Counter({str(week(0)): 2, str(week(1)): 1, None: 1})
    assert len(set(table.read().inputFiles()) & set(table.read(1).inputFiles())) == 1
    mtimes_before = get_file_mtimes(tmp_path)
    table.compact(rows_per_file=4)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_compaction_uses_one_task_per_output_file(spark, flags, tmp_path):
    periods = [None, *map(week, range(1, 12)), *[week(0)] * 150]
    rows = [
        ExtractRow(f"extract{i}.gz", period_start=period)
        for i in range(4)
        for period in periods
    ]
    write_extract_files(tmp_path / "in", rows)
    table = JoinedTable(spark, str(tmp_path / "table"))
    table.add_new_files(
        FolderExtractSource(spark, str(tmp_path / "in"), files_per_portion=1), flags
    )
    table.compact(rows_per_file=200)

    task_ids = [
        file.rpartition("/")[2].split("-")[1] for file in table.read().inputFiles()
    ]
    assert len(task_ids) == len(set(task_ids)) == 15
    assert table.files_by_week()[str(week(0))] == 3
    assert_same_rows(table.read(), [(*row, "Yes") for row in rows])


def test_monthly_appends_are_compacted_to_one_file_per_week(
    spark, odd_tables, empty_tables
):
    query = """
        SELECT period_start, count(*), avg(score), count(*) FILTER (rural_urban = 'Yes'),
               count(DISTINCT date_trunc('month', updated_at))
        FROM kept JOIN stored_files USING (file_name) GROUP BY ALL"""
    result = rows_of(joined_table_compaction(spark, odd_tables))
    expected = rows_of(fetch_sql_rows(odd_tables, query))
    assert_same_rows([row[:4] for row in result], [row[:4] for row in expected])
    assert all(
        files_before >= appends and files_after == 1
        for (*_, files_before, files_after), (*_, appends) in zip(result, expected)
    )
    assert joined_table_compaction(spark, empty_tables).isEmpty()


def test_replay_overwrites_only_target_day(spark, tmp_path):
    state = DailyTotals(spark, str(tmp_path))
    state.store(arrived(spark, (ExtractRow(), 1), (ExtractRow(), 2), (ExtractRow(), 3)))
    corrected_df = arrived(
        spark, (ExtractRow(score=0.1), 1), (ExtractRow(prodt="Flats", score=0.2), 2)
    )
    state.replay(corrected_df, date(2025, 1, 2))
    state.replay(corrected_df, date(2025, 1, 3))
    assert_same_rows(
        state.read().select("batch_day", "prodt", "score_sum"),
        [(date(2025, 1, 1), "Letters", 0.9), (date(2025, 1, 2), "Flats", 0.2)],
    )


def test_sketches_merge_across_batches_and_skip_duplicate_batch(spark, tmp_path):
    state = LaneSketches(spark, str(tmp_path))
    second_batch_df = arrived(
        spark,
        (ExtractRow(orgn_zip_5="1001"), 2),
        (ExtractRow(dest_zip_5="30003", period_start=week(1)), 2),
    )
    state.add(arrived(spark, (ExtractRow(), 1)), batch=0)
    state.add(second_batch_df, batch=1)
    sketches_df = state.add(second_batch_df, batch=1)
    assert_same_rows(
        estimate_cumulative_lanes(sketches_df),
        [("Yes", week(0), 2, 1, 1), ("Yes", week(1), 1, 1, 2)],
    )


def test_zip_table_merge_is_idempotent(spark, tmp_path):
    table = ZipTable(spark, str(tmp_path))
    table.load(
        make_df(spark, [("1", "Yes"), ("2", "Yes"), ("3", "No")], ZIP_LIST_COLUMNS)
    )
    new_zip_list_df = make_df(
        spark, [("00001", "Yes"), ("2", None), ("4", "No")], ZIP_LIST_COLUMNS
    )
    table.merge(new_zip_list_df)
    merged_df = table.zips.read().select("zip_code", "rural_urban")
    assert_same_rows(merged_df, [("00001", "Yes"), ("00002", None), ("00004", "No")])
    assert_same_rows(
        table.changes(),
        [
            ("00002", "Yes", None, "update", 2),
            ("00003", "No", None, "delete", 2),
            ("00004", None, "No", "insert", 2),
        ],
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert {row.action for row in table.merge(new_zip_list_df).collect()} == {"same"}
    assert get_file_mtimes(tmp_path) == mtimes_before
