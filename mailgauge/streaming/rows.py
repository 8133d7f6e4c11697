"""Streaming jobs that write row-level data. Each micro-batch overwrites its own partition, so replays are idempotent."""

import logging
import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailgauge import storage
from mailgauge.operators.classification import join_origin_flag
from mailgauge.operators.cleaning import KEEP_NAN, CleaningRules, filter_valid_rows
from mailgauge.operators.lookup import Lookup
from mailgauge.schemas import EXTRACT_COLUMNS, JOINED_COLUMNS
from mailgauge.sources.tables import read_partitioned
from mailgauge.streaming.runner import CATCH_UP, STATE_PARTITIONS_KEY, Schedule

logger = logging.getLogger(__name__)

_STATE_STORE = "spark.sql.streaming.stateStore"
# Keep unbounded state in RocksDB on executor disks. Changelog checkpointing uploads only each batch's changes.
LARGE_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def _write_batch(batch: DataFrame, number: int, output: str) -> None:
    batch.write.mode("overwrite").parquet(f"{output}/rows/batch={number}")


def start_joined_rows(
    rows: DataFrame,
    flags: Lookup,
    output: str,
    schedule: Schedule = CATCH_UP,
    rules: CleaningRules = KEEP_NAN,
) -> StreamingQuery:
    """Append valid rows joined with their origin flag, logging the input and valid row counts per micro-batch."""

    def process_batch(batch: DataFrame, number: int) -> None:
        observation = Observation()
        observed_df = batch.observe(
            observation,
            F.count("*").alias("read"),
            F.count_if(rules.usable()).alias("kept"),
        )
        _write_batch(
            join_origin_flag(filter_valid_rows(observed_df, rules), flags),
            number,
            output,
        )
        logger.info(
            "Batch %d: %d rows read, %d kept",
            number,
            observation.get["read"],
            observation.get["kept"],
        )

    return schedule.start(
        rows.sparkSession, rows.writeStream.foreachBatch(process_batch), output
    )


def read_joined_rows(spark: SparkSession, output: str) -> DataFrame:
    return read_partitioned(spark, f"{output}/rows", JOINED_COLUMNS)


def first_occurrences(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    Rows are looked up in the state store one at a time, so no task buffers its whole partition in memory. Duplicates
    within an Arrow batch are dropped before the shuffle, so a very frequent row does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    # Normalize -0.0 and NaN bit patterns, because the state store compares keys as raw bytes.
    normalized_cols = {
        name: F.nanvl(F.col(name) + 0.0, F.lit(math.nan))
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    return (
        rows.mapInArrow(deduplicate_batches, rows.schema)
        .withColumns(normalized_cols)
        .dropDuplicates()
    )


def _has_aggregate_state(spark: SparkSession, output: str) -> bool:
    """Return whether the checkpoint was created with ``_deduplicate_by_aggregation``.

    Spark cannot change the stateful operator type of an existing checkpoint.
    """
    checkpoint_path = f"{output}/_checkpoint"
    if not storage.exists(spark, f"{checkpoint_path}/state"):
        return False
    return (
        not spark.read.format("state-metadata")
        .load(checkpoint_path)
        .filter("operatorName = 'stateStoreSave'")
        .isEmpty()
    )


def _deduplicate_by_aggregation(rows: DataFrame) -> DataFrame:
    """Deduplicate like ``first_occurrences``, using an update-mode aggregation whose memory grows with batch size.

    The aggregation emits every row updated by a micro-batch. A row is new if all its occurrences are in that batch.
    """
    # In a streaming query, current_timestamp() is the batch timestamp, which is stable across replays.
    grouped = rows.withColumn("batch_time", F.current_timestamp()).groupBy(
        *rows.columns
    )
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def start_distinct_rows(
    rows: DataFrame,
    output: str,
    schedule: Schedule = CATCH_UP,
    rules: CleaningRules = KEEP_NAN,
) -> StreamingQuery:
    """Append valid rows, deduplicated across all files regardless of how late a duplicate arrives.

    The first run fixes the number of state partitions: the session's shuffle partitions if set, otherwise
    one per core. Allow one partition per 100 million distinct rows.
    """
    spark = rows.sparkSession
    num_partitions = (
        spark.conf.get(STATE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    deduplicate = (
        _deduplicate_by_aggregation
        if _has_aggregate_state(spark, output)
        else first_occurrences
    )
    deduplicated_df = deduplicate(
        filter_valid_rows(rows, rules).select(*EXTRACT_COLUMNS)
    )
    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(
        partial(_write_batch, output=output)
    )
    return schedule.start(
        spark,
        writer,
        output,
        {**LARGE_STATE_SETTINGS, STATE_PARTITIONS_KEY: num_partitions},
    )


def read_distinct_rows(spark: SparkSession, output: str) -> DataFrame:
    return read_partitioned(spark, f"{output}/rows", EXTRACT_COLUMNS)
