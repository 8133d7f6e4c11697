"""Streaming watchlist of rural origin ZIPs whose latest weekly score is below the target.

A ZIP's state holds its latest week, plus the count and sum of scores for that week and for all earlier weeks.
States can be merged in any order, so each micro-batch is pre-aggregated map-side. A stateful function keyed by
ZIP would cause skew by sending all rows for a bulk-mail hub to one task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailgauge.functions.measures import TARGET, reaches
from mailgauge.functions.zips import is_rural, pad_zip
from mailgauge.operators.classification import join_origin_flag
from mailgauge.operators.cleaning import SKIP_NAN, CleaningRules, filter_valid_rows
from mailgauge.operators.lookup import Lookup
from mailgauge.sources.versions import VersionedTable
from mailgauge.streaming.runner import CATCH_UP, Schedule

_LATEST_WEEK_COLUMNS = {
    "zip": "string",
    "latest_period": "date",
    "latest_records": "bigint",
}
ZIP_STATE_COLUMNS = {
    **_LATEST_WEEK_COLUMNS,
    "latest_sum": "double",
    "earlier_records": "bigint",
    "earlier_sum": "double",
}
WATCHLIST_COLUMNS = {
    **_LATEST_WEEK_COLUMNS,
    "latest_score": "double",
    "earlier_score": "double",
}


def build_weekly_zip_states(rural_df: DataFrame) -> DataFrame:
    """Build one partial state per origin ZIP and week, with earlier-week totals set to zero."""
    by_zip_week = rural_df.groupBy(
        pad_zip("orgn_zip_5").alias("zip"), F.col("period_start").alias("latest_period")
    )
    totals_df = by_zip_week.agg(
        F.count("*").alias("latest_records"), F.sum("score").alias("latest_sum")
    )
    return totals_df.selectExpr("*", "0L AS earlier_records", "0D AS earlier_sum")


def merge_zip_states(states_df: DataFrame) -> DataFrame:
    """Merge states into one row per ZIP, adding superseded weeks to the earlier-week totals."""
    windowed_df = states_df.withColumn(
        "newest", F.max("latest_period").over(Window.partitionBy("zip"))
    )
    is_latest = F.col("latest_period") == F.col("newest")
    agg_exprs = []
    for measure in ("records", "sum"):
        latest = F.col(f"latest_{measure}")
        earlier = F.col(f"earlier_{measure}")
        agg_exprs.append(F.sum(F.when(is_latest, latest)).alias(f"latest_{measure}"))
        agg_exprs.append(
            F.sum(F.when(is_latest, earlier).otherwise(earlier + latest)).alias(
                f"earlier_{measure}"
            )
        )
    return windowed_df.groupBy("zip").agg(
        F.max("latest_period").alias("latest_period"), *agg_exprs
    )


def filter_below_target(states_df: DataFrame, target: float = TARGET) -> DataFrame:
    score_cols = {
        f"{prefix}_score": F.try_divide(f"{prefix}_sum", f"{prefix}_records")
        for prefix in ("latest", "earlier")
    }
    return (
        states_df.withColumns(score_cols)
        .filter(~reaches("latest_score", target))
        .select(*WATCHLIST_COLUMNS)
    )


def watchlist_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/watchlist", WATCHLIST_COLUMNS)


def start_watchlist(
    rows: DataFrame,
    flags: Lookup,
    output: str,
    schedule: Schedule = CATCH_UP,
    rules: CleaningRules = SKIP_NAN,
    target: float = TARGET,
) -> StreamingQuery:
    """Rewrite the watchlist after each micro-batch, adding or updating ZIPs and removing those that recover."""
    spark = rows.sparkSession
    state_table = VersionedTable(spark, f"{output}/standings", ZIP_STATE_COLUMNS)

    def update_watchlist(batch_df: DataFrame, batch_id: int) -> None:
        # State is versioned by batch ID, so a replayed batch starts from the same prior state.
        merged_df = merge_zip_states(
            build_weekly_zip_states(batch_df).unionByName(
                state_table.read(before=batch_id)
            )
        )
        states_df = state_table.write(merged_df, batch_id)
        watchlist_table(spark, output).write(
            filter_below_target(states_df, target), batch_id
        )

    rural_df = join_origin_flag(filter_valid_rows(rows, rules), flags).filter(
        is_rural() & F.isnotnull("period_start")
    )
    writer = rural_df.select(
        "orgn_zip_5", "period_start", "score"
    ).writeStream.foreachBatch(update_watchlist)
    return schedule.start(spark, writer, output)
