"""Data quality queries covering rejected rows, valid rows and their impact on the metrics."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.operators import quality
from mailgauge.operators.cleaning import KEEP_NAN, SKIP_NAN, get_rejected_rows
from mailgauge.plans.inputs import InputTables
from mailgauge.scratch import create_scratch_folder
from mailgauge.sources.tables import replace_table


def usable_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return rows that pass the cleaning rules: a known origin, a score, and a margin of error of at most 0.05."""
    return InputTables(spark, tables).usable(KEEP_NAN)


def rejected_rows(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the rejected rows, each tagged with the cleaning rules it fails."""
    return replace_table(
        get_rejected_rows(InputTables(spark, tables)["extracts"]),
        output or create_scratch_folder(spark, "rejected"),
    )


def ingest_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows read, rejected by each rule, retained, and retained without a rural flag, across all files."""
    inputs = InputTables(spark, tables)
    return quality.ingest_counts(inputs["extracts"], inputs.flags)


def ingest_counts_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows read, rejected by each rule, retained, and retained without a rural flag, per file."""
    inputs = InputTables(spark, tables)
    return quality.ingest_counts(inputs["extracts"], inputs.flags, "file_name")


def unmatched_zips(spark: SparkSession, tables: str) -> DataFrame:
    """Find origin and destination ZIPs that have no rural flag, with the reason and affected row count."""
    inputs = InputTables(spark, tables)
    return quality.find_unmatched_zips(inputs.usable(KEEP_NAN), inputs["rural_zips"])


def implausible_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Count implausible values per product that pass cleaning and distort its averages."""
    return quality.count_implausible_measures(
        InputTables(spark, tables).usable(KEEP_NAN)
    )


def unusual_files(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each file's on-time rate with the expected rate for its products and week, to detect faulty files."""
    return quality.unusual_files(InputTables(spark, tables).usable(SKIP_NAN))


def repeated_rows_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Compare metrics per rural flag before and after deduplicating repeated and redelivered rows."""
    inputs = InputTables(spark, tables)
    return quality.compute_duplicate_impact(inputs.usable(SKIP_NAN), inputs.flags)


def zip_fanout_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Compare metrics per rural flag between a plain join, where duplicate ZIPs cause fan-out, and a deduplicated lookup."""
    inputs = InputTables(spark, tables)
    return quality.compute_fanout_impact(inputs.usable(KEEP_NAN), inputs["rural_zips"])


def zip_district_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find origin ZIPs reported under multiple districts, with the most frequent district for each."""
    return quality.find_district_conflicts(InputTables(spark, tables)["extracts"])


def rural_zip_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rural and urban ZIPs per area that have any scores, and those that have valid scores."""
    inputs = InputTables(spark, tables)
    return quality.compute_zip_coverage(inputs["extracts"], inputs["rural_zips"])


def margin_threshold_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how the margin-of-error threshold affects retained row counts and on-time rates."""
    inputs = InputTables(spark, tables)
    return quality.compute_margin_sensitivity(inputs["extracts"], inputs.flags)
