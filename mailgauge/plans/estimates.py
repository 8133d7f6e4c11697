"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.jobs.mergeable_states import LaneSketches
from mailgauge.operators import sampling, sketches
from mailgauge.operators.classification import join_origin_flag
from mailgauge.operators.cleaning import SKIP_NAN
from mailgauge.operators.service import DISTRICT_KEYS
from mailgauge.plans.inputs import InputTables
from mailgauge.scratch import create_scratch_folder


def approx_distinct_lanes(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct origin, destination and lane counts per district and rural flag."""
    return sketches.estimate_distinct_lanes(
        InputTables(spark, tables).flagged(SKIP_NAN)
    )


def approx_cumulative_lanes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate weekly and cumulative distinct lane counts from stored weekly sketches."""
    state = LaneSketches(spark, output or create_scratch_folder(spark, "lane-sketches"))
    return sketches.estimate_cumulative_lanes(
        state.add(InputTables(spark, tables).flagged(SKIP_NAN))
    )


def approx_days_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median and tail percentiles of delivery days per product and rural flag."""
    return sketches.estimate_days_percentiles(
        InputTables(spark, tables).flagged(SKIP_NAN)
    )


def approx_heavy_lanes(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy-hitter lanes with enough rows to skew the unweighted averages."""
    return sketches.find_heavy_hitter_lanes(InputTables(spark, tables).usable(SKIP_NAN))


def stratified_audit_sample(
    spark: SparkSession, tables: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of 25 rows per district and rural flag, with sampling weights."""
    inputs = InputTables(spark, tables)
    flagged_df = join_origin_flag(
        inputs["extracts"].filter(SKIP_NAN.usable()), inputs.flags
    )
    return sampling.stratified_sample(flagged_df, DISTRICT_KEYS, seed=seed)
