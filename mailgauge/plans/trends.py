"""Queries for metric trends across reporting weeks and file arrival dates."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.models.slowdown import explain_slowdown
from mailgauge.operators import history, lanes, restatements, trends
from mailgauge.operators.cleaning import KEEP_NAN, SKIP_NAN
from mailgauge.operators.inventory import with_arrival_time
from mailgauge.plans.inputs import InputTables


def weekly_rate_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weekly rural and urban on-time rates, with the previous week's rate and a four-week rolling rate."""
    return trends.compute_rate_trend(InputTables(spark, tables).flagged(SKIP_NAN))


def below_target_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find streaks of three or more weeks in which a district's rural mail stayed below target."""
    return trends.find_below_target_streaks(
        InputTables(spark, tables).flagged(SKIP_NAN)
    )


def district_outage_weeks(spark: SparkSession, tables: str) -> DataFrame:
    """Detect weeks in which a district's on-time rate fell far below its baseline."""
    return trends.detect_outage_weeks(InputTables(spark, tables).usable(SKIP_NAN))


def slowdown_explanation(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top combinations of district, product, flag and lane behind the latest drop in the national rate."""
    return explain_slowdown(InputTables(spark, tables).flagged(SKIP_NAN))


def weekly_lane_turnover(spark: SparkSession, tables: str) -> DataFrame:
    """Compute week-over-week turnover of measured lanes and the change in service on retained lanes."""
    return lanes.compute_weekly_turnover(InputTables(spark, tables).usable(SKIP_NAN))


def restatement_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Compute, per week, how many scores were restated by later files and by how much."""
    inputs = InputTables(spark, tables)
    return restatements.compute_weekly_revisions(
        with_arrival_time(inputs.usable(SKIP_NAN), inputs["bucket_objects"])
    )


def kpi_history(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the KPIs as of the end of each file arrival date."""
    inputs = InputTables(spark, tables)
    return history.key_figure_history(
        inputs.flagged(SKIP_NAN), inputs["bucket_objects"]
    )


def unweighted_merge_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how far each district's averages would drift from the true values under daily mean-of-means merges."""
    inputs = InputTables(spark, tables)
    return history.unweighted_merge_drift(
        inputs.flagged(KEEP_NAN), inputs["bucket_objects"]
    )
