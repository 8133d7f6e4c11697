"""Streaming jobs that use the input tables as file sources.

Each job processes all available files and returns its output table. Rerunning with the same
``output`` resumes the stream and processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.plans.inputs import InputTables
from mailgauge.scratch import create_scratch_folder
from mailgauge.streaming import aggregates, rows, watchlist
from mailgauge.streaming.runner import await_termination


def stream_joined_table(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Clean and flag incoming rows, and append each to the joined table exactly once."""
    inputs = InputTables(spark, tables)
    output = output or create_scratch_folder(spark, "joined")
    await_termination(
        spark, rows.start_joined_rows(inputs.stream("extracts"), inputs.flags, output)
    )
    return rows.read_joined_rows(spark, output)


def stream_distinct_rows(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and store published scores, regardless of how often or how late they are redelivered."""
    output = output or create_scratch_folder(spark, "distinct")
    await_termination(
        spark,
        rows.start_distinct_rows(InputTables(spark, tables).stream("extracts"), output),
    )
    return rows.read_distinct_rows(spark, output)


def stream_weekly_rates(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain weekly rates by district and flag, updating earlier weeks as late data arrives."""
    inputs = InputTables(spark, tables)
    output = output or create_scratch_folder(spark, "weekly-rates")
    await_termination(
        spark,
        aggregates.start_weekly_rates(inputs.stream("extracts"), inputs.flags, output),
    )
    return aggregates.weekly_rates_table(spark, output).read()


def stream_rural_zip_watchlist(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain a watchlist of rural origin ZIPs that are below target in their latest week."""
    inputs = InputTables(spark, tables)
    output = output or create_scratch_folder(spark, "watchlist")
    await_termination(
        spark,
        watchlist.start_watchlist(inputs.stream("extracts"), inputs.flags, output),
    )
    return watchlist.watchlist_table(spark, output).read()


def stream_file_arrivals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain daily counts of extracts arriving in the object store, and of those not yet summarised."""
    inputs = InputTables(spark, tables)
    output = output or create_scratch_folder(spark, "arrivals")
    await_termination(
        spark,
        aggregates.start_file_arrivals(
            inputs.stream("bucket_objects"), inputs["processed_log"], output
        ),
    )
    return aggregates.file_arrivals_table(spark, output).read()
