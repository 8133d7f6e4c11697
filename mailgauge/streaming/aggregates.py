"""Streaming aggregations. Counts and sums are held in Spark's state store, which commits with each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailgauge.functions.dates import week_start
from mailgauge.functions.measures import sum_or_zero
from mailgauge.operators import summaries
from mailgauge.operators.classification import join_endpoint_flags, join_origin_flag
from mailgauge.operators.cleaning import (
    KEEP_NAN,
    SKIP_NAN,
    CleaningRules,
    filter_valid_rows,
)
from mailgauge.operators.inventory import discover_extracts
from mailgauge.operators.lookup import Lookup
from mailgauge.scratch import materialize
from mailgauge.sources.summary_folders import write_summaries
from mailgauge.sources.versions import VersionedTable
from mailgauge.streaming.runner import (
    CATCH_UP,
    SMALL_STATE_SETTINGS,
    STATE_PARTITIONS_KEY,
    Schedule,
    start_upserts,
)

WEEK_KEYS = {"week_start": "date", "orgn_dist_name": "string", "rural_urban": "string"}
WEEKLY_COLUMNS = {
    **WEEK_KEYS,
    "records": "bigint",
    "avg_score": "double",
    "avg_days": "double",
}
ARRIVAL_COLUMNS = {
    "arrival_day": "date",
    **dict.fromkeys(("files", "total_bytes", "new_files", "new_bytes"), "bigint"),
}


def start_summaries(
    rows: DataFrame,
    flags: Lookup,
    output: str,
    schedule: Schedule = CATCH_UP,
    rules: CleaningRules = KEEP_NAN,
    kinds: tuple[summaries.SummarySpec, ...] = summaries.MAIN_SUMMARIES,
) -> StreamingQuery:
    """Write the summary CSVs to ``output`` after each micro-batch. The checkpoint replaces the processed-file log."""

    def publish_summaries(totals_df: DataFrame, _batch_id: int) -> None:
        write_summaries(summaries.roll_up(totals_df, kinds), output, kinds)

    keys = summaries.get_grain_keys(kinds)
    totals_df = summaries.aggregate_totals(
        join_endpoint_flags(filter_valid_rows(rows, rules), flags, keys), *keys
    )
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(
        publish_summaries
    )
    return schedule.start(rows.sparkSession, writer, output, SMALL_STATE_SETTINGS)


def weekly_rates_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, output, WEEKLY_COLUMNS)


def start_weekly_rates(
    rows: DataFrame,
    flags: Lookup,
    output: str,
    schedule: Schedule = CATCH_UP,
    rules: CleaningRules = SKIP_NAN,
) -> StreamingQuery:
    """Maintain on-time rate and average delivery days by week, district and flag. Late rows update their own week."""
    flagged_df = join_origin_flag(
        filter_valid_rows(rows, rules).filter(F.isnotnull("period_start")), flags
    )
    by_week = flagged_df.withColumn("week_start", week_start()).groupBy(*WEEK_KEYS)
    rates_df = by_week.agg(
        F.count("*").alias("records"),
        F.avg("score").alias("avg_score"),
        F.avg("avg_days_to_delr").alias("avg_days"),
    )
    return start_upserts(
        rates_df,
        list(WEEK_KEYS),
        weekly_rates_table(rows.sparkSession, output),
        schedule,
    )


def file_arrivals_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, output, ARRIVAL_COLUMNS)


def start_file_arrivals(
    notifications_df: DataFrame,
    log_df: DataFrame,
    output: str,
    schedule: Schedule = CATCH_UP,
) -> StreamingQuery:
    """Maintain daily counts of total and new (not yet logged) extract files from object store notifications."""
    # The daily counts need few state partitions, but the join with the full log uses the session's partition count.
    num_partitions = int(notifications_df.sparkSession.conf.get(STATE_PARTITIONS_KEY))
    logged_paths_df = materialize(log_df.select("path").distinct()).repartition(
        num_partitions, "path"
    )
    files_df = discover_extracts(
        notifications_df.repartition(num_partitions, "object_name"), logged_paths_df
    )
    by_day = files_df.groupBy(F.to_date("updated_at").alias("arrival_day"))
    counts_df = by_day.agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if("is_new").alias("new_files"),
        sum_or_zero(F.when(F.col("is_new"), F.col("size_bytes"))).alias("new_bytes"),
    )
    return start_upserts(
        counts_df,
        ["arrival_day"],
        file_arrivals_table(notifications_df.sparkSession, output),
        schedule,
    )
