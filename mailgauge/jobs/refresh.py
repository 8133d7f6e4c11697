"""Scheduled refresh job: merge new files into the summaries and update the dashboard data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge.jobs.incremental import SummaryStore
from mailgauge.operators import dashboard
from mailgauge.operators.lookup import Lookup
from mailgauge.operators.summaries import roll_up
from mailgauge.scratch import checkpoint
from mailgauge.session import run_concurrently
from mailgauge.sources.csv_files import write_csv_folder
from mailgauge.sources.deliveries import ExtractSource
from mailgauge.sources.stamps import read_version_marker, stamping
from mailgauge.sources.summary_folders import read_summaries


def load_dashboard(spark: SparkSession, results: str) -> DataFrame:
    """Read the five summaries and prepare them for the panels. A summary without CSV files contributes no rows."""
    return dashboard.prepare_dashboard_data(read_summaries(spark, results))


def write_panels(
    dashboard_df: DataFrame,
    folder: str,
    num_districts: int = dashboard.DEFAULT_DISTRICTS,
) -> None:
    """Write each panel's data to a CSV folder named after the panel."""
    panels = dashboard.build_all_panels(dashboard_df, num_districts)
    writes = [
        partial(write_csv_folder, panel, f"{folder}/{name}")
        for name, panel in panels.items()
    ]
    run_concurrently(dashboard_df.sparkSession, writes)


def refresh(store: SummaryStore, source: ExtractSource, flags: Lookup) -> DataFrame:
    """Merge new files and rewrite the panels in ``<store>/dashboard`` if they are stale.

    Returns the overview metrics ``before`` and ``after`` the run, for sanity checking.
    """
    spark = store.spark
    panels_path = f"{store.root}/dashboard"
    change = store.update(source, flags).change
    before = dashboard.prepare_dashboard_data(
        roll_up(store.totals_of(change.before), store.kinds)
    )
    after = checkpoint(load_dashboard(spark, store.results))
    marker = read_version_marker(spark, panels_path)
    if marker is None or marker.note != change.after.note:
        with stamping(spark, panels_path, change.after.version, change.after.note):
            write_panels(after, panels_path)

    def get_overview(stage: str, file_count: int, df: DataFrame) -> DataFrame:
        labels = F.lit(stage).alias("stage"), F.lit(file_count).cast("bigint").alias(
            "files"
        )
        return dashboard.overview(df).select(
            *labels, "total_records", "rural_pct", "urban_pct", "worst_district"
        )

    return get_overview("before", change.before.count, before).union(
        get_overview("after", change.after.count, after)
    )
