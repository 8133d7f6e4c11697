"""On-time scores, the service target, and comparisons that ignore floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailgauge.functions import as_column

# Service target: the percentage of mail that should arrive on time.
TARGET_PCT = 89.0
TARGET = TARGET_PCT / 100

# Floating-point sums depend on summation order, which varies between runs. Rankings and
# thresholds therefore compare values to this many decimal places.
DECIMALS = 9


def round_for_comparison(value: Column | str) -> Column:
    """Round to the precision used for rankings and thresholds."""
    return F.round(as_column(value), DECIMALS)


def reaches(value: Column | str, threshold: float = TARGET) -> Column:
    """Check ``round_for_comparison(value) >= threshold`` in a form cheap enough to evaluate for every row."""
    return as_column(value) >= threshold - 0.5 * 10**-DECIMALS


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(as_column(value), F.lit(None))


def clamp(value: Column | str, low: float, high: float) -> Column:
    return F.least(F.greatest(as_column(value), F.lit(low)), F.lit(high))


def mean_from_totals(total: Column | str, count: Column | str) -> Column:
    """Compute the mean from pre-aggregated sums and counts. Return null if there are no values."""
    return F.try_divide(F.sum(total), F.sum(count))


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
