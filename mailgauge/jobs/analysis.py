"""Full analysis: process every extract from scratch to produce a joined table and three reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from mailgauge.functions.file_names import is_top_level
from mailgauge.operators.classification import join_origin_flag, build_flag_lookup
from mailgauge.operators.cleaning import KEEP_NAN, CleaningRules, filter_valid_rows
from mailgauge.operators.lookup import Lookup
from mailgauge.operators.summaries import (
    MAIN_SUMMARIES,
    build_overview_reports,
    summarise,
)
from mailgauge.schemas import JOINED_COLUMNS
from mailgauge.scratch import checkpoint
from mailgauge.sources.deliveries import FolderExtractSource
from mailgauge.sources.extract_files import read_top_level_extracts
from mailgauge.sources.tables import replace_table_in_chunks
from mailgauge.sources.zip_list import read_zip_list


def write_joined_rows(
    chunks: Iterable[DataFrame],
    flags: Lookup,
    table_path: str,
    rules: CleaningRules = KEEP_NAN,
) -> DataFrame:
    """Overwrite the table with the valid rows, keeping all columns and adding the origin flag, without a shuffle."""
    joined_chunks = (
        join_origin_flag(filter_valid_rows(df, rules), flags) for df in chunks
    )
    return replace_table_in_chunks(
        flags.table.sparkSession, joined_chunks, table_path, JOINED_COLUMNS
    )


def run_analysis(
    spark: SparkSession,
    extracts: str,
    zip_list: str,
    output: str,
    rules: CleaningRules = KEEP_NAN,
    *,
    listing: DataFrame | None = None,
    quarantine: str | None = None,
) -> dict[str, DataFrame]:
    """Write the joined rows for a folder's top-level extracts, then show and return the reports.

    The gzip files are decompressed once. The reports share a single column-pruned scan of the new table.
    ``listing`` and ``quarantine`` are passed to ``FolderExtractSource``. A failed run leaves the existing table intact.
    """
    flags = build_flag_lookup(read_zip_list(spark, zip_list))
    if listing is None and quarantine is None:
        chunks = [read_top_level_extracts(spark, extracts)]
    else:
        source = FolderExtractSource(spark, extracts, listing, quarantine)
        chunks = source.portions(source.files().filter(is_top_level("path")))
    joined_df = write_joined_rows(chunks, flags, output, rules)
    reports = build_overview_reports(checkpoint(summarise(joined_df, MAIN_SUMMARIES)))
    for report_df in reports.values():
        report_df.show(truncate=False)
    return reports
