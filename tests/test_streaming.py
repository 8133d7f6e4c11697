"""Test streaming queries across micro-batches, including crashes between the batch write and checkpoint commit."""

import logging
import random
import re
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mailgauge import storage
from mailgauge.operators.summaries import MAIN_SUMMARIES
from mailgauge.plans import sql, streams
from mailgauge.plans.inputs import InputTables
from mailgauge.sources.extract_files import stream_extracts
from mailgauge.sources.summary_folders import read_summaries
from mailgauge.sources.tables import add_batch
from mailgauge.streaming.aggregates import start_file_arrivals, start_summaries
from mailgauge.streaming.raw_files import RawFileStream
from mailgauge.streaming.rows import (
    read_distinct_rows,
    start_distinct_rows,
    start_joined_rows,
)
from mailgauge.streaming.runner import Schedule, run_chained_queries, await_termination
from mailgauge.streaming.watchlist import start_watchlist, watchlist_table
from tests import made_up
from tests.comparing import assert_same_rows, get_file_mtimes
from tests.made_up import (
    NAN,
    ExtractRow,
    write_extract_files,
    delete_checkpoint_commit,
    week,
    write_lines,
)


def append_and_run_dedup_stream(spark, base_dir, part_number, rows):
    """Append a Parquet file to the extracts table and run the deduplication stream to completion."""
    (base_dir / "extracts.parquet").mkdir(exist_ok=True)
    pq.write_table(
        made_up.make_arrow_table(rows),
        base_dir / f"extracts.parquet/part-{part_number}.parquet",
    )
    query = start_distinct_rows(
        InputTables(spark, str(base_dir)).stream("extracts"), str(base_dir / "out")
    )
    await_termination(spark, query)
    return query


def test_dedup_plan_has_no_aggregate_or_sort(spark, tmp_path, capsys):
    rows = [ExtractRow(score=0.1), ExtractRow(score=0.2)]
    for batch_id in range(2):
        append_and_run_dedup_stream(
            spark, tmp_path, batch_id, rows[: batch_id + 1]
        ).explain()
        plan = capsys.readouterr().out
        assert "StreamingDeduplicate" in plan and not re.search("Aggregate|Sort", plan)
    assert_same_rows(
        read_distinct_rows(spark, str(tmp_path / "out")), [row[1:] for row in rows]
    )


def test_hot_key_is_deduplicated_before_stateful_operator(spark, tmp_path):
    (state_operator,) = append_and_run_dedup_stream(
        spark, tmp_path, 0, [ExtractRow()] * 30_000
    ).lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert_same_rows(
        read_distinct_rows(spark, str(tmp_path / "out")), [ExtractRow()[1:]]
    )


def test_dedup_ignores_sign_of_zero_and_nan(spark, tmp_path):
    row = ExtractRow(
        prodt=None,
        period_start=None,
        score=NAN,
        score_plus_1=0.0,
        avg_days_to_delr=None,
    )
    append_and_run_dedup_stream(spark, tmp_path, 0, [row])
    append_and_run_dedup_stream(
        spark, tmp_path, 1, [row._replace(score=-NAN), row._replace(score_plus_1=-0.0)]
    )
    assert_same_rows(read_distinct_rows(spark, str(tmp_path / "out")), [row[1:]])


def test_dedup_resumes_from_checkpoint_with_aggregate_state(
    spark, tmp_path, monkeypatch
):
    existing_row = ExtractRow(score=0.1)
    new_row = ExtractRow(score=0.2)
    with monkeypatch.context() as patched:
        patched.setattr(
            "mailgauge.streaming.rows._has_aggregate_state", lambda *_: True
        )
        append_and_run_dedup_stream(spark, tmp_path, 0, [existing_row])
    append_and_run_dedup_stream(spark, tmp_path, 1, [existing_row, new_row])
    assert_same_rows(
        read_distinct_rows(spark, str(tmp_path / "out")),
        [existing_row[1:], new_row[1:]],
    )


def test_raw_stream_counts_valid_and_invalid_rows_once_on_batch_replay(
    spark, flags, tmp_path
):
    input_dir = tmp_path / "in"
    stream = RawFileStream(spark, str(tmp_path / "out"), str(tmp_path / "quarantine"))
    write_extract_files(input_dir, [ExtractRow(score=1.0)] * 3)
    await_termination(spark, stream.start(str(input_dir), flags))
    # The malformed score is synthetic.
    write_lines(
        input_dir / "extract2.gz",
        ["score,ORGN_ZIP_5,overall_moe", "0.6,1001,0.01", "high,1001,0", "1,-1,0"],
    )
    await_termination(spark, stream.start(str(input_dir), flags))
    delete_checkpoint_commit(tmp_path / "out", 1)
    await_termination(spark, stream.start(str(input_dir), flags))

    second_file_outcomes = [
        ("kept", "Yes", 1, 0.6),
        ("malformed", None, 1, None),
        ("rejected", None, 1, None),
    ]
    expected = [
        ("extract1.gz", "kept", "Yes", 3, 1.0),
        *[("extract2.gz", *row) for row in second_file_outcomes],
    ]
    assert_same_rows(stream.outcomes(), expected)
    summaries_df = read_summaries(spark, stream.output, MAIN_SUMMARIES)
    # The second file has no district or product columns.
    assert_same_rows(
        summaries_df.select("records", "avg_score"),
        [(4, 0.9), *[(3, 1.0), (1, 0.6)] * 2],
    )


def test_add_batch_resumes_interrupted_move(spark, tmp_path, monkeypatch):
    df = spark.range(30, numPartitions=3)
    original_move = storage.move

    def move_one_file_then_fail(spark, staging_dir, partition_dir):
        file_name = max(storage.iter_folder_names(spark, staging_dir))
        original_move(
            spark, f"{staging_dir}/{file_name}", f"{partition_dir}/{file_name}"
        )
        made_up.failing()

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="made-up failure"
    ):
        patched.setattr(storage, "move", move_one_file_then_fail)
        add_batch(df, str(tmp_path), 0)
    (moved_file,) = tmp_path.glob("batch=0/part-*")
    add_batch(df, str(tmp_path), 0)
    assert moved_file.exists()
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), [(row_id, 0) for row_id in range(30)]
    )


def test_chained_queries_propagate_rows_and_stop_on_downstream_failure(
    spark, flags, tmp_path
):
    write_extract_files(tmp_path / "in", [ExtractRow()] * 2)
    raw_stream = RawFileStream(spark, str(tmp_path / "raw"), str(tmp_path / "broken"))
    schedule = Schedule("200 milliseconds")

    def fail_batch(batch_df, _batch_id):
        raise OSError(f"made-up failure after {batch_df.count()} rows")

    def start_downstream_query():
        return schedule.start(
            spark,
            raw_stream.kept_rows().writeStream.foreachBatch(fail_batch),
            str(tmp_path / "out"),
        )

    with pytest.raises(StreamingQueryException, match="after 2 rows"):
        run_chained_queries(
            spark,
            [
                partial(raw_stream.start, str(tmp_path / "in"), flags, schedule),
                start_downstream_query,
            ],
            schedule,
        )
    assert spark.streams.active == []


def test_processed_log_join_uses_session_shuffle_partitions(
    spark, odd_tables, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    inputs = InputTables(session, odd_tables)
    query = start_file_arrivals(
        inputs.stream("bucket_objects"), inputs["processed_log"], str(tmp_path)
    )
    await_termination(session, query)
    query.explain()
    partition_counts = dict(
        re.findall(
            r"Exchange hashpartitioning\((\w+)#\d+, (\d+)\)", capsys.readouterr().out
        )
    )
    assert (partition_counts["path"], partition_counts["object_name"]) == ("7", "7")


def test_summaries_update_incrementally_from_new_gzip_files(spark, flags, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def run_summary_stream():
        await_termination(
            spark,
            start_summaries(
                stream_extracts(spark, str(input_dir)), flags, str(output_dir)
            ),
        )

    write_extract_files(input_dir, [ExtractRow(score=1.0)] * 3)
    run_summary_stream()
    delete_checkpoint_commit(output_dir, 0)
    write_extract_files(input_dir, [ExtractRow("extract_v2/2.gz", score=0.6)])
    write_lines(input_dir / "notes.gz", ["not an extract"])
    run_summary_stream()
    assert_same_rows(
        read_summaries(spark, str(output_dir), MAIN_SUMMARIES).select(
            "records", "avg_score"
        ),
        [(4, 0.9)] * 3,
    )

    mtimes_before = get_file_mtimes(output_dir)
    run_summary_stream()
    assert get_file_mtimes(output_dir) == mtimes_before


def test_each_batch_logs_read_and_kept_row_counts(spark, flags, tmp_path, caplog):
    write_extract_files(
        tmp_path / "in", [ExtractRow(), ExtractRow(), ExtractRow(score=None)]
    )
    with caplog.at_level(logging.INFO, "mailgauge"):
        await_termination(
            spark,
            start_joined_rows(
                stream_extracts(spark, str(tmp_path / "in")),
                flags,
                str(tmp_path / "out"),
            ),
        )
    assert "Batch 0: 3 rows read, 2 kept" in caplog.messages


def test_running_watchlist_inserts_updates_and_deletes_zip_codes(
    spark, flags, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_extract_files(
        input_dir,
        [
            ExtractRow(score=0.5),
            ExtractRow(orgn_zip_5="1002", period_start=week(1), score=0.6),
        ],
    )
    new_rows = [
        ExtractRow("extract2.gz", period_start=week(1), score=0.95),
        ExtractRow("extract2.gz", "01002", score=1.0),
    ]
    write_extract_files(tmp_path, new_rows)
    query = start_watchlist(
        stream_extracts(spark, str(input_dir)),
        flags,
        output_dir,
        Schedule("200 milliseconds"),
    )
    try:
        query.processAllAvailable()
        assert watchlist_table(spark, output_dir).read().count() == 2
        # Add the file atomically so the running stream never reads a partial file.
        (input_dir / "extract2.gz").hardlink_to(tmp_path / "extract2.gz")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        watchlist_table(spark, output_dir).read(), [("01002", week(1), 1, 0.6, 1.0)]
    )
