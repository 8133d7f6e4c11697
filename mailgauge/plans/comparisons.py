"""Queries on the rural-urban service gap: its size, drivers and statistical uncertainty."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.models import effects, raking
from mailgauge.operators import gaps
from mailgauge.operators.cleaning import SKIP_NAN
from mailgauge.plans.inputs import InputTables


def origin_dest_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute volume and service metrics for each rural/urban combination of origin and destination."""
    return gaps.origin_dest_matrix(
        InputTables(spark, tables).flagged_at_both_ends(SKIP_NAN)
    )


def district_rural_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Compare rural and urban service within each district, ranked by the rural shortfall."""
    return gaps.district_gap(InputTables(spark, tables).flagged(SKIP_NAN))


def product_rural_gap_test(spark: SparkSession, tables: str) -> DataFrame:
    """Test each product's rural-urban on-time rate gap for statistical significance."""
    return gaps.product_gap_test(InputTables(spark, tables).flagged(SKIP_NAN))


def rural_gap_decomposition(spark: SparkSession, tables: str) -> DataFrame:
    """Decompose the gap into a product mix effect and a within-product service effect."""
    return gaps.gap_decomposition(InputTables(spark, tables).flagged(SKIP_NAN))


def rural_gap_by_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compare rural and urban on-time rates and delivery days by approximate origin-destination distance."""
    return gaps.gap_by_distance(InputTables(spark, tables).flagged(SKIP_NAN))


def matched_rural_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each product's rural-urban gap, matching on destination area and week."""
    return gaps.matched_gap(InputTables(spark, tables).flagged(SKIP_NAN))


def rural_gap_influence(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the leave-one-out national gap for each origin ZIP, and whether excluding it flips the sign."""
    return gaps.gap_influence(InputTables(spark, tables).flagged(SKIP_NAN))


def bootstrap_rural_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate a confidence interval for the gap using a cluster bootstrap over origin ZIPs."""
    return gaps.bootstrap_gap(InputTables(spark, tables).flagged(SKIP_NAN))


def raked_rural_urban_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute rural and urban on-time rates after raking to the same product and district distributions."""
    return raking.raked_rates(InputTables(spark, tables).flagged(SKIP_NAN))


def rural_effect_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the effects of rural origin and destination on on-time rate, controlling for product and district."""
    return effects.estimate_rural_effect(
        InputTables(spark, tables).flagged_at_both_ends(SKIP_NAN)
    )
