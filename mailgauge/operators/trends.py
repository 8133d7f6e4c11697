"""Weekly on-time rate trends. Rows are grouped by reporting week regardless of arrival time.

Data is first aggregated to one row per group and week, so window partitions are bounded by the number of weeks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailgauge.functions.measures import (
    TARGET,
    round_for_comparison,
    mean_from_totals,
    reaches,
)
from mailgauge.functions.zips import is_classified, is_rural


def aggregate_weekly_scores(valid_df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``records``, ``score_sum`` and ``avg_score`` by keys and week, dropping rows with a null key or week."""
    grouped = valid_df.dropna(subset=[*keys, "period_start"]).groupBy(
        *keys, "period_start"
    )
    totals_df = grouped.agg(
        F.count("*").alias("records"), F.sum("score").alias("score_sum")
    )
    return totals_df.withColumn("avg_score", F.col("score_sum") / F.col("records"))


def compute_rate_trend(flagged_df: DataFrame, rolling_weeks: int = 4) -> DataFrame:
    """Compute weekly rural and urban rates, with the previous week's rate and a record-weighted rolling average."""
    date_window = Window.partitionBy("rural_urban").orderBy(F.unix_date("period_start"))
    rolling_window = date_window.rangeBetween(1 - 7 * rolling_weeks, 0)
    return aggregate_weekly_scores(
        flagged_df.filter(is_classified()), "rural_urban"
    ).select(
        "rural_urban",
        "period_start",
        "records",
        "avg_score",
        F.max("avg_score")
        .over(date_window.rangeBetween(-7, -7))
        .alias("previous_score"),
        (
            F.sum("score_sum").over(rolling_window)
            / F.sum("records").over(rolling_window)
        ).alias("rolling_score"),
    )


def find_below_target_streaks(
    flagged_df: DataFrame, min_weeks: int = 3, target: float = TARGET
) -> DataFrame:
    """Find consecutive weeks in which a district's rural mail missed the target. A week without data ends a streak."""
    below_target_df = aggregate_weekly_scores(
        flagged_df.filter(is_rural()), "orgn_dist_name"
    ).filter(~reaches("avg_score", target))
    # Gaps and islands: the date minus 7 * row_number days is constant within a streak.
    weekday_window = Window.partitionBy(
        "orgn_dist_name", F.dayofweek("period_start")
    ).orderBy("period_start")
    streak_weeks_df = below_target_df.withColumn(
        "run", F.date_sub("period_start", 7 * F.row_number().over(weekday_window))
    )
    streaks_df = streak_weeks_df.groupBy("orgn_dist_name", "run").agg(
        F.min("period_start").alias("first_period"),
        F.max("period_start").alias("last_period"),
        F.count("*").cast("int").alias("weeks"),
        F.sum("records").alias("records"),
        mean_from_totals("score_sum", "records").alias("avg_score"),
    )
    return streaks_df.filter(F.col("weeks") >= min_weeks).drop("run")


def detect_outage_weeks(
    valid_df: DataFrame, mad_threshold: float = 4.5, min_records: int = 3
) -> DataFrame:
    """Detect weeks far below a district's median rate. Median absolute deviation (MAD) keeps outliers from masking each other."""
    district_window = Window.partitionBy("orgn_dist_name")
    score = F.col("avg_score")
    median_score = F.col("usual_score")
    mad = F.col("spread")
    weekly_df = (
        aggregate_weekly_scores(valid_df, "orgn_dist_name")
        .filter(F.col("records") >= min_records)
        .withColumn("usual_score", F.median(score).over(district_window))
        .withColumn(
            "spread", F.median(F.abs(score - median_score)).over(district_window)
        )
    )
    is_outage = (round_for_comparison(mad) > 0) & (
        round_for_comparison(score)
        < round_for_comparison(median_score - mad_threshold * mad)
    )
    return weekly_df.filter(is_outage).drop("score_sum")
