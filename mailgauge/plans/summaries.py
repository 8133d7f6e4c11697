"""Queries that build the summary tables and their underlying joined rows."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.functions.file_names import is_extract_name
from mailgauge.jobs.analysis import write_joined_rows
from mailgauge.operators import classification, summaries
from mailgauge.operators.cleaning import KEEP_NAN
from mailgauge.plans.inputs import InputTables
from mailgauge.scratch import create_scratch_folder
from mailgauge.sources.summary_folders import replace_summary


def _build_and_write_summary(
    spark: SparkSession, tables: str, output: str | None, summary: summaries.SummarySpec
) -> DataFrame:
    inputs = InputTables(spark, tables)
    flagged_df = classification.join_endpoint_flags(
        inputs.usable(KEEP_NAN), inputs.flags, [summary.flag]
    )
    return replace_summary(
        summaries.summarise(flagged_df, [summary]),
        output or create_scratch_folder(spark, "results"),
        summary,
    )


def rural_urban_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write record count, on-time rate, delivery days and next-day rate by origin rural/urban flag."""
    return _build_and_write_summary(spark, tables, output, summaries.RURAL_URBAN)


def district_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write record count, on-time rate and delivery days by origin district and rural/urban flag."""
    return _build_and_write_summary(spark, tables, output, summaries.DISTRICT)


def mailtype_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write record count and on-time rate by product and rural/urban flag."""
    return _build_and_write_summary(spark, tables, output, summaries.MAILTYPE)


def origin_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write record count and on-time rate for mail sent from rural and from urban areas."""
    return _build_and_write_summary(spark, tables, output, summaries.ORIGIN)


def dest_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write record count and on-time rate for mail received in rural and in urban areas."""
    return _build_and_write_summary(spark, tables, output, summaries.DESTINATION)


def summaries_one_pass(spark: SparkSession, tables: str) -> DataFrame:
    """Compute all five summaries as one table in a single pass over the extracts."""
    return summaries.summarise(
        InputTables(spark, tables).flagged_at_both_ends(KEEP_NAN)
    )


def summary_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a cube over district, product and rural/urban flag for drill-down analysis."""
    return summaries.cube(InputTables(spark, tables).flagged(KEEP_NAN))


def batch_joined_table(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the usable rows of the top-level extracts with their origin flag, as the full analysis does."""
    inputs = InputTables(spark, tables)
    extracts_df = inputs["extracts"].filter(
        is_extract_name("file_name", subfolders=False)
    )
    return write_joined_rows(
        [extracts_df], inputs.flags, output or create_scratch_folder(spark, "joined")
    )


def label_both_ends(spark: SparkSession, tables: str) -> DataFrame:
    """Label the origin and destination of every usable row as rural or urban."""
    inputs = InputTables(spark, tables)
    return classification.label_both_ends(inputs.usable(KEEP_NAN), inputs.flags)
