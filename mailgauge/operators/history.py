"""Metric history across daily batches.

All functions take valid, flagged rows, with either the object store listing or a per-row ``arrived_at`` timestamp.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgauge.functions.measures import mean_from_totals
from mailgauge.functions.zips import is_rural, is_urban
from mailgauge.operators.inventory import filter_extract_objects
from mailgauge.operators.summaries import (
    AVERAGES,
    MAIN_SUMMARIES,
    TOTAL_COLUMNS,
    merge_totals,
    get_grain_keys,
    aggregate_totals,
)

DAILY_COLUMNS = {
    "batch_day": "date",
    **dict.fromkeys(get_grain_keys(MAIN_SUMMARIES), "string"),
    **TOTAL_COLUMNS,
}


def batch_day() -> Column:
    return F.to_date("arrived_at")


def daily_totals(df: DataFrame) -> DataFrame:
    """Aggregate totals by arrival date. These roll up to the main summaries for any set of days."""
    return aggregate_totals(
        df, batch_day().alias("batch_day"), *get_grain_keys(MAIN_SUMMARIES)
    )


def _totals_by_day(flagged_df: DataFrame, objects: DataFrame, *keys: str) -> DataFrame:
    """Return daily totals. Pre-aggregating by file means the join never shuffles raw rows, even for a large listing."""
    arrivals = filter_extract_objects(objects).selectExpr(
        "object_name AS file_name", "updated_at AS arrived_at"
    )
    file_totals = aggregate_totals(flagged_df, "file_name", *keys).join(
        arrivals, "file_name"
    )
    return merge_totals(file_totals, batch_day().alias("batch_day"), *keys)


def key_figure_history(flagged_df: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the cumulative record count and rural and urban on-time rates as of the end of each batch day."""
    flag_totals = _totals_by_day(flagged_df, objects, "rural_urban")
    # The unpartitioned window runs over only one row per calendar day.
    cumulative_window = Window.orderBy("batch_day")

    def cumulative_sum(predicate: Column, measure: str) -> Column:
        return F.sum(F.sum(F.when(predicate, F.col(measure)).otherwise(0))).over(
            cumulative_window
        )

    def on_time_pct(predicate: Column) -> Column:
        return 100 * F.try_divide(
            cumulative_sum(predicate, "score_sum"), cumulative_sum(predicate, "records")
        )

    return flag_totals.groupBy("batch_day").agg(
        F.sum("records").alias("new_records"),
        cumulative_sum(F.isnotnull("rural_urban"), "records").alias("total_records"),
        on_time_pct(is_rural()).alias("rural_pct"),
        on_time_pct(is_urban()).alias("urban_pct"),
    )


def unweighted_merge_drift(flagged_df: DataFrame, objects: DataFrame) -> DataFrame:
    """Compare each district's true averages with those that daily unweighted merges would have stored.

    Averaging the stored value with each new one halves the weight of all earlier runs, so no replay is
    needed: the latest run has weight 1/2, the previous 1/4, and so on, with the first two weighted equally.
    """
    keys = ["orgn_dist_name", "rural_urban"]
    measures = {"score": AVERAGES["avg_score"], "days": AVERAGES["avg_days"]}
    runs = _totals_by_day(flagged_df, objects, *keys)
    window = Window.partitionBy(*keys)

    def weighted_contribution(sum_column: str, count_column: str) -> Column:
        mean = F.try_divide(sum_column, count_column)
        decay_exponent = F.least(
            F.count(mean).over(window.orderBy(F.desc("batch_day"))),
            F.count(mean).over(window) - 1,
        )
        return mean * F.pow(0.5, decay_exponent)

    weighted_runs = runs.withColumns(
        {
            f"merged_{name}": weighted_contribution(*columns)
            for name, columns in measures.items()
        }
    )
    agg_exprs = []
    for name, (sum_column, count_column) in measures.items():
        agg_exprs.append(
            mean_from_totals(sum_column, count_column).alias(f"true_{name}")
        )
        agg_exprs.append(F.sum(f"merged_{name}").alias(f"merged_{name}"))
    return weighted_runs.groupBy(*keys).agg(
        F.count("*").alias("runs"), F.sum("records").alias("records"), *agg_exprs
    )
