"""Queries that supply the dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.jobs.refresh import load_dashboard
from mailgauge.operators import dashboard
from mailgauge.operators.classification import join_endpoint_flags
from mailgauge.operators.cleaning import KEEP_NAN
from mailgauge.operators.summaries import (
    ALL_SUMMARIES,
    DESTINATION,
    DISTRICT,
    MAILTYPE,
    MAIN_SUMMARIES,
    ORIGIN,
    RURAL_URBAN,
    SummarySpec,
    get_grain_keys,
    summarise,
)
from mailgauge.plans.inputs import InputTables
from mailgauge.scratch import create_scratch_folder
from mailgauge.sources.summary_folders import read_summaries, write_summaries


def _compute_summaries(
    spark: SparkSession, tables: str, *kinds: SummarySpec
) -> DataFrame:
    inputs = InputTables(spark, tables)
    return summarise(
        join_endpoint_flags(
            inputs.usable(KEEP_NAN), inputs.flags, get_grain_keys(kinds)
        ),
        kinds,
    )


def _prepare_dashboard_data(
    spark: SparkSession, tables: str, *kinds: SummarySpec
) -> DataFrame:
    return dashboard.prepare_dashboard_data(_compute_summaries(spark, tables, *kinds))


def dashboard_load(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the five summaries and load them in dashboard format, with labels, percentages and short names."""
    results_dir = output or create_scratch_folder(spark, "results")
    write_summaries(_compute_summaries(spark, tables, *ALL_SUMMARIES), results_dir)
    return load_dashboard(spark, results_dir).drop("avg_score", "avg_days")


def dashboard_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Compute KPIs: rural and urban on-time rates versus the target and each other, delivery days and record count."""
    return dashboard.key_figures(_prepare_dashboard_data(spark, tables, RURAL_URBAN))


def sending_vs_receiving(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the origin and destination summaries, and compare outbound and inbound mail for rural and urban areas."""
    results_dir = output or create_scratch_folder(spark, "results")
    specs = (ORIGIN, DESTINATION)
    write_summaries(_compute_summaries(spark, tables, *specs), results_dir, specs)
    return dashboard.sending_vs_receiving(
        dashboard.prepare_dashboard_data(read_summaries(spark, results_dir, specs))
    )


def rural_urban_panels(spark: SparkSession, tables: str) -> DataFrame:
    """Return data for the on-time and delivery-days bar charts, including the axis range for days."""
    return dashboard.rural_urban_panels(
        _prepare_dashboard_data(spark, tables, RURAL_URBAN)
    )


def worst_rural_districts(
    spark: SparkSession, tables: str, count: int = 10
) -> DataFrame:
    """Return the 5 to 20 districts with the lowest rural on-time rate, compared with the target and rural average."""
    return dashboard.worst_rural_districts(
        _prepare_dashboard_data(spark, tables, RURAL_URBAN, DISTRICT), count
    )


def worst_rural_mail_types(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten products with the lowest rural on-time rate, deduplicated by short name."""
    return dashboard.worst_rural_mail_types(
        _prepare_dashboard_data(spark, tables, MAILTYPE)
    )


def headline_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether rural and urban mail both miss the target, which is faster, and the worst rural district and product."""
    return dashboard.headline_findings(
        _prepare_dashboard_data(spark, tables, *MAIN_SUMMARIES)
    )
