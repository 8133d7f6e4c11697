"""Queries that track each file's ingestion status, from publication to aggregation."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.operators import inventory
from mailgauge.plans.inputs import InputTables

_LISTS = ("file_index", "download_tracker", "bucket_objects", "processed_log")


def discover_extract_files(spark: SparkSession, tables: str) -> DataFrame:
    """List the extracts in the bucket, flagging whether each is included in the full analysis and whether it is new."""
    inputs = InputTables(spark, tables)
    return inventory.discover_extracts(
        inputs["bucket_objects"], inputs["processed_log"]
    )


def file_backlog_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count published, downloaded, stored, processed and pending files."""
    inputs = InputTables(spark, tables)
    return inventory.backlog_counts(*[inputs[name] for name in _LISTS])


def file_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile files across the tracking tables, with row counts, to find missing or stalled files."""
    inputs = InputTables(spark, tables)
    return inventory.reconcile_files(
        *[inputs[name] for name in _LISTS], inputs["extracts"]
    )


def missing_file_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps in the sequence numbers of the stored extracts."""
    return inventory.find_missing_file_numbers(
        InputTables(spark, tables)["bucket_objects"]
    )


def redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    """Find files with duplicate content under different names, which a log of file names cannot detect."""
    return inventory.redelivered_files(InputTables(spark, tables)["extracts"])


def late_rows_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Measure arrival lag per reporting week, to show when late-arriving data stops changing its metrics."""
    inputs = InputTables(spark, tables)
    return inventory.get_arrival_lag_by_period(
        inputs["extracts"], inputs["bucket_objects"]
    )
