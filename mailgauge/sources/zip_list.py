"""Reader for the published list that classifies ZIPs as rural or urban."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.schemas import ZIP_LIST_COLUMNS
from mailgauge.sources.csv_files import (
    READ_OPTIONS,
    MissingColumnsError,
    schema_for_header,
)


def read_zip_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the ZIP list from CSV, dropping extra columns. ZIPs are read as strings to preserve leading zeros."""
    header = spark.read.text(path).first()
    if header is None:
        raise MissingColumnsError(f"The ZIP list {path} has no header")
    schema = schema_for_header(header.value, ZIP_LIST_COLUMNS, needed=ZIP_LIST_COLUMNS)
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .csv(path)
        .select(*ZIP_LIST_COLUMNS)
    )
