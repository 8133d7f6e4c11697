"""Time-based holdout of the latest weeks, for evaluating models on unseen data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgauge.functions.dates import date_literal


def in_latest_periods(df: DataFrame, n_periods: int) -> Column:
    """Return a predicate that is true for the latest ``n_periods`` periods and false for earlier or null periods."""
    periods = df.select("period_start").dropna().distinct()
    latest = periods.orderBy(F.desc("period_start")).take(n_periods)
    if not latest:
        return F.lit(False)
    # This form never evaluates to null and still allows predicate pushdown.
    return F.col("period_start").isNotNull() & (
        F.col("period_start") >= date_literal(latest[-1].period_start)
    )
