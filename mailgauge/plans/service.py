"""Service-level queries: target attainment, weighted rates and distributions."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.operators import service
from mailgauge.operators.cleaning import SKIP_NAN
from mailgauge.plans.inputs import InputTables


def target_attainment(spark: SparkSession, tables: str) -> DataFrame:
    """Count scores per district and rural flag that meet the target, and those that differ from it beyond their margin of error."""
    return service.compute_target_attainment(
        InputTables(spark, tables).flagged(SKIP_NAN)
    )


def worst_products_per_district(spark: SparkSession, tables: str) -> DataFrame:
    """Return each district's three worst products for rural mail, with their national rural on-time rates."""
    return service.find_worst_products_per_district(
        InputTables(spark, tables).flagged(SKIP_NAN)
    )


def precision_weighted_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute precision-weighted district on-time rates alongside the unweighted averages."""
    return service.compute_precision_weighted_rates(
        InputTables(spark, tables).flagged(SKIP_NAN)
    )


def extra_day_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of late mail that is one day late per product and rural flag, and whether an extra day meets the target."""
    return service.compute_extra_day_recovery(
        InputTables(spark, tables).flagged(SKIP_NAN)
    )


def score_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a score histogram per rural flag, to show the tail that averages hide."""
    return service.compute_score_histogram(InputTables(spark, tables).flagged(SKIP_NAN))


def delivery_days_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact median and tail percentiles of delivery days per district and rural flag."""
    return service.compute_days_percentiles(
        InputTables(spark, tables).flagged(SKIP_NAN)
    )
