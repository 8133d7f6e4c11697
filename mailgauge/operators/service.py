"""Service levels by district, product and flag. All functions expect usable, flagged rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailgauge.functions.measures import (
    TARGET,
    round_for_comparison,
    mean_from_totals,
    reaches,
)
from mailgauge.functions.zips import is_rural
from mailgauge.operators.ordering import add_running_total
from mailgauge.operators.summaries import aggregate_totals

DISTRICT_KEYS = ("orgn_dist_name", "rural_urban")
PERCENTILES = (50, 90, 99)


def compute_target_attainment(
    flagged_df: DataFrame, target: float = TARGET
) -> DataFrame:
    """Count scores that meet the target, and those that meet or miss it even allowing for their margin of error."""
    score = F.col("score")
    margin = F.col("overall_moe")
    on_target_count = F.count_if(reaches(score, target))
    return flagged_df.groupBy(*DISTRICT_KEYS).agg(
        F.count("*").alias("records"),
        on_target_count.alias("meeting"),
        (on_target_count / F.count("*")).alias("meeting_share"),
        F.count_if(reaches(score - margin, target)).alias("clearly_meeting"),
        F.count_if(~reaches(score + margin, target)).alias("clearly_missing"),
        reaches(F.avg(score), target).alias("mean_meets_target"),
    )


def find_worst_products_per_district(
    flagged_df: DataFrame, top_n: int = 3, min_records: int = 5
) -> DataFrame:
    """Return each district's lowest-scoring products for rural mail, with each product's national rural rate."""
    totals_df = aggregate_totals(
        flagged_df.filter(is_rural() & F.isnotnull("prodt")), "orgn_dist_name", "prodt"
    )
    product_window = Window.partitionBy("prodt")
    scores_df = totals_df.withColumns(
        {
            "avg_score": F.col("score_sum") / F.col("records"),
            "national_score": F.sum("score_sum").over(product_window)
            / F.sum("records").over(product_window),
        }
    )
    rank = F.row_number().over(
        Window.partitionBy("orgn_dist_name").orderBy(
            round_for_comparison("avg_score"), "prodt"
        )
    )
    return (
        scores_df.filter(
            F.isnotnull("orgn_dist_name") & (F.col("records") >= min_records)
        )
        .select(
            "orgn_dist_name",
            rank.alias("position"),
            "prodt",
            "records",
            "avg_score",
            "national_score",
        )
        .filter(F.col("position") <= top_n)
    )


def compute_precision_weighted_rates(
    flagged_df: DataFrame, min_margin: float = 0.005
) -> DataFrame:
    """Compute inverse-variance weighted on-time rates and Kish's effective sample size.

    Margins are floored at ``min_margin``; otherwise a single zero margin would take all the weight.
    """
    margin = F.greatest("overall_moe", F.lit(min_margin))
    weight = 1 / (margin * margin)
    return flagged_df.groupBy(*DISTRICT_KEYS).agg(
        F.count("*").alias("records"),
        F.avg("score").alias("avg_score"),
        mean_from_totals(weight * F.col("score"), weight).alias("weighted_score"),
        (F.pow(F.sum(weight), 2) / F.sum(weight * weight)).alias("effective_records"),
    )


def compute_extra_day_recovery(
    flagged_df: DataFrame, target: float = TARGET
) -> DataFrame:
    """Per product and flag, compute the share of late mail that is one day late and whether an extra day meets the target."""
    score = F.col("score")
    score_plus_1 = F.col("score_plus_1")
    valid_df = flagged_df.filter(
        (score >= 0) & (score <= score_plus_1) & (score_plus_1 <= 1)
    )
    products_df = valid_df.groupBy("prodt", "rural_urban").agg(
        F.count("*").alias("records"),
        F.avg(score).alias("avg_score"),
        F.avg(score_plus_1).alias("avg_score_plus_1"),
        mean_from_totals(score_plus_1 - score, 1 - score).alias("recovered_share"),
    )
    status = (
        F.when(reaches("avg_score", target), "met")
        .when(reaches("avg_score_plus_1", target), "met_with_extra_day")
        .otherwise("missed")
    )
    return products_df.withColumn("target_status", status)


def compute_score_histogram(flagged_df: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a score histogram per flag: ``bins`` equal bins over [0, 1], underflow bin -1 and overflow bin ``bins``."""
    score = F.col("score")
    # Floating-point multiplication can push a score across a bin edge, so compare with the nearest edge directly.
    nearest_edge = F.rint(score * bins)
    in_range_bin = F.least(
        F.when(score < nearest_edge / bins, nearest_edge - 1).otherwise(nearest_edge),
        F.lit(bins - 1),
    )
    bin_index = (
        F.when(score < 0, -1).when(score > 1, bins).otherwise(in_range_bin.cast("int"))
    )

    counts_df = flagged_df.groupBy("rural_urban", bin_index.alias("bin")).agg(
        F.count("*").alias("records")
    )
    flag_window = Window.partitionBy("rural_urban")
    total = F.sum("records").over(flag_window)
    return counts_df.withColumns(
        {
            "share": F.col("records") / total,
            "cumulative_share": F.sum("records").over(flag_window.orderBy("bin"))
            / total,
        }
    )


def compute_days_percentiles(
    flagged_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles of delivery days per district and flag, without interpolation.

    Spark's exact ``percentile`` holds a group's values in one task. This counts each distinct value
    and takes a running total over the counts, which distributes even the largest group across tasks.
    """
    days = F.col("avg_days_to_delr")
    counts_df = (
        flagged_df.filter(days.isNotNull()).groupBy(*DISTRICT_KEYS, days).count()
    )
    cumulative_df = add_running_total(counts_df, F.col("count"), [days], DISTRICT_KEYS)
    percentile_conditions = {
        pct: F.col("running") * 100 >= F.col("total") * pct for pct in percentiles
    }
    return cumulative_df.groupBy(*DISTRICT_KEYS).agg(
        F.sum("count").alias("records"),
        *[
            F.min(F.when(condition, days)).alias(f"p{pct}_days")
            for pct, condition in percentile_conditions.items()
        ],
        F.max(days).alias("max_days"),
    )
