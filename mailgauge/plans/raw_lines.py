"""Queries that parse and profile raw CSV extract lines."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.operators import raw_lines
from mailgauge.plans.inputs import InputTables
from mailgauge.scratch import create_scratch_folder
from mailgauge.sources.tables import replace_table


def extract_lines_parse(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write well-formed lines to a single typed table, mapping each file's columns by its own header."""
    parsed_df = raw_lines.parse_lines(InputTables(spark, tables)["extract_lines"])
    return replace_table(
        raw_lines.filter_valid_rows(parsed_df),
        output or create_scratch_folder(spark, "parsed"),
    )


def extract_lines_quarantine(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write malformed lines to a quarantine table, with their source location and failure reason."""
    parsed_df = raw_lines.parse_lines(InputTables(spark, tables)["extract_lines"])
    return replace_table(
        raw_lines.filter_malformed_lines(parsed_df),
        output or create_scratch_folder(spark, "quarantine"),
    )


def extract_header_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report each file's missing and unknown columns, and whether it has the usual header."""
    return raw_lines.audit_headers(InputTables(spark, tables)["extract_lines"])


def extract_column_types(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each raw column's type across all files, and report values that widen it or would lose leading zeros."""
    return raw_lines.infer_column_types(InputTables(spark, tables)["extract_lines"])
