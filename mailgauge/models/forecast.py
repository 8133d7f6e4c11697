"""On-time rate forecasts per district: a baseline level plus the persistent part of the latest deviation from it.

Persistence at each forecast horizon is estimated by pooling all districts. Data is aggregated to one row
per district and week, so window partitions are bounded by the number of weeks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgauge.functions.measures import TARGET, clamp, mean_from_totals
from mailgauge.models.holdout import in_latest_periods
from mailgauge.scratch import checkpoint

DISTRICT = "orgn_dist_name"
# When estimating the baseline, weekly scores are clipped to within this many standard errors of it.
CLIP_ERRORS = 2.0
# Clipping shifts the baseline, so it is repeated for this many iterations.
CLIP_STEPS = 2
# Standard deviation of weekly scores around the baseline that remains even with very large samples.
WEEKLY_NOISE = 0.01
# Pseudo-counts that shrink a district's baseline towards the national mean and a weekly deviation towards zero.
LEVEL_DAMPING, DEPARTURE_DAMPING = 5, 20
# Shrinks persistence towards zero, equivalent to observing one deviation of this size with no carry-over.
PERSISTENCE_DAMPING = 0.1
# Deviations are not carried forward beyond this many weeks.
MAX_WEEKS_AHEAD = 8


def _add_level_and_deviation(
    weekly_df: DataFrame, national_mean: float, variance: float
) -> DataFrame:
    """Add the district baseline (``level``), a Huber mean robust to outages, and weekly deviation (``departure``)."""
    district_window = Window.partitionBy(DISTRICT)
    records = F.col("records")
    score = F.col("actual_score")
    level = F.col("level")
    max_deviation = CLIP_ERRORS * F.sqrt(variance / records + WEEKLY_NOISE**2)

    def smoothed_mean(value: Column) -> Column:
        total = (
            F.sum(records * value).over(district_window) + LEVEL_DAMPING * national_mean
        )
        return total / (F.sum(records).over(district_window) + LEVEL_DAMPING)

    clipped_mean = smoothed_mean(
        F.least(F.greatest(score, level - max_deviation), level + max_deviation)
    )
    with_level = weekly_df.withColumn("level", smoothed_mean(score))
    for _ in range(CLIP_STEPS):
        with_level = with_level.withColumn("level", clipped_mean)
    return with_level.withColumn(
        "departure", (score - level) * records / (records + DEPARTURE_DAMPING)
    )


def _estimate_persistence(weekly_df: DataFrame) -> DataFrame:
    """Estimate by least squares the fraction of a deviation that persists at each ``weeks_ahead`` horizon."""
    lagged = weekly_df.selectExpr(
        "*", f"explode(sequence(1, {MAX_WEEKS_AHEAD})) AS weeks_ahead"
    )
    lagged = lagged.selectExpr(
        DISTRICT,
        "period_start + 7 * weeks_ahead AS period_start",
        "weeks_ahead",
        "departure",
    )
    outcomes = weekly_df.selectExpr(
        DISTRICT, "period_start", "actual_score - level AS outcome"
    )
    persistence = F.expr("sum(departure * outcome)") / (
        F.expr("sum(departure * departure)") + PERSISTENCE_DAMPING**2
    )
    pairs = lagged.join(outcomes, [DISTRICT, "period_start"])
    return pairs.groupBy("weeks_ahead").agg(
        clamp(persistence, 0.0, 1.0).alias("carry_over")
    )


def forecast_districts(usable_df: DataFrame, held_out_periods: int = 4) -> DataFrame:
    """Forecast the latest weeks from earlier ones, returning ``forecast_score`` alongside ``actual_score``."""
    grouped = usable_df.dropna(subset=[DISTRICT, "period_start"]).groupBy(
        DISTRICT, "period_start"
    )
    moments = (
        F.count("*").alias("records"),
        F.avg("score").alias("actual_score"),
        F.var_pop("score").alias("spread"),
    )
    weekly_df = checkpoint(grouped.agg(*moments))
    is_held_out = in_latest_periods(weekly_df, held_out_periods)
    train_df = weekly_df.filter(~is_held_out)
    national_mean, variance = train_df.agg(
        F.coalesce(
            mean_from_totals(F.expr("records * actual_score"), "records"), F.lit(TARGET)
        ),
        F.coalesce(
            mean_from_totals(F.expr("records * spread"), F.expr("records - 1")),
            F.lit(0.0),
        ),
    ).first()

    history = checkpoint(_add_level_and_deviation(train_df, national_mean, variance))
    latest = history.groupBy(DISTRICT).agg(
        F.max("period_start").alias("last_seen"),
        F.max("level").alias("level"),
        F.max_by("departure", "period_start").alias("departure"),
    )
    holdout_df = weekly_df.filter(is_held_out).join(latest, DISTRICT, "left")
    holdout_df = holdout_df.withColumn(
        "weeks_ahead", F.ceil(F.datediff("period_start", "last_seen") / 7)
    )
    forecast = F.coalesce("level", F.lit(national_mean)) + F.expr(
        "coalesce(carry_over * departure, 0)"
    )
    return holdout_df.join(
        _estimate_persistence(history), "weeks_ahead", "left"
    ).select(
        DISTRICT,
        "period_start",
        "records",
        "actual_score",
        clamp(forecast, 0.0, 1.0).alias("forecast_score"),
    )
