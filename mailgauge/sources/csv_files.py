"""Read and write CSV files with headers, using a single dialect that round-trips values unchanged."""

import csv
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from mailgauge import storage
from mailgauge.schemas import to_ddl
from mailgauge.sources.tables import STRICT_OPTIONS, create_empty_table

READ_OPTIONS = {
    **STRICT_OPTIONS,
    "header": True,
    "escape": '"',
    "multiLine": True,
    # Validate every file's header against the schema, or a reordered file would populate the wrong columns.
    "enforceSchema": False,
    "mode": "FAILFAST",
    # An unquoted empty field is always null. A sentinel absent from real data preserves "" as an empty string.
    "nullValue": "\uffffnull\uffff",
}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Marks a folder whose files escape quotes by doubling them. Other Spark jobs use a backslash by default.
DIALECT_FILE = "_RFC4180"


class MissingColumnsError(ValueError):
    """A file's header is missing required columns."""


def schema_for_header(
    header: str, column_types: Mapping[str, str], needed: Collection[str]
) -> str:
    """Build a DDL schema from a header, matching known columns case-insensitively and typing the rest as strings."""
    names = [
        name.lower() if name.lower() in column_types else name
        for name in next(csv.reader([header]))
    ]
    missing = [name for name in needed if name not in names]
    if missing:
        raise MissingColumnsError(f"The header {header!r} lacks: {', '.join(missing)}")
    return to_ddl({name: column_types.get(name, "string") for name in names})


def write_csv_folder(rows: DataFrame, folder: str) -> None:
    rows.write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder)
    storage.write_text(rows.sparkSession, f"{folder}/{DIALECT_FILE}", "")


def read_csv_folder(
    spark: SparkSession, folder: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a folder's ``.csv`` files into one DataFrame, which is empty if there are none or the folder is missing.

    A folder without the dialect marker is read with Spark's default backslash escaping.
    """
    if not storage.exists(spark, folder):
        return create_empty_table(spark, columns)
    reader = spark.read.schema(to_ddl(columns)).options(
        **READ_OPTIONS, pathGlobFilter="*.csv"
    )
    return reader.csv(
        folder,
        escape='"' if storage.exists(spark, f"{folder}/{DIALECT_FILE}") else "\\",
    )
