"""List the gzip CSV extracts and read them as typed rows or raw lines, in batch or streaming mode.

An extract's ``file_name`` is its path relative to the folder. Since gzip is not splittable, an extract too
large for one task may be stored as a folder of that name with ``part-*.gz`` files, each with the header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge import storage
from mailgauge.functions.file_names import (
    EXTRACT_PREFIX,
    EXTRACT_SUFFIX,
    is_extract_name,
    is_top_level,
    without_part,
)
from mailgauge.operators.lookup import Lookup
from mailgauge.schemas import (
    EXTRACT_COLUMNS,
    REQUIRED_COLUMNS,
    ROW_COLUMNS,
    quote_identifier,
)
from mailgauge.scratch import checkpoint, materialize
from mailgauge.sources.csv_files import READ_OPTIONS, schema_for_header
from mailgauge.sources.tables import STREAM_OPTIONS, STRICT_OPTIONS, create_empty_table

DEFAULT_HEADER = ",".join(EXTRACT_COLUMNS)
_LISTING_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": f"*{EXTRACT_SUFFIX}"}


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path, relative to the folder."""
    uri = F.col("_metadata.file_path")
    path = F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
    return F.substr(path, F.lit(len(storage.qualify_path(spark, folder)) + 2))


def _build_escaped_paths(folder: str, names: Sequence[str]) -> list[str]:
    return [storage.escape_glob(f"{folder}/{name}") for name in names]


def _select_extract_columns(scan_df: DataFrame, folder: str) -> DataFrame:
    """Select the standard columns, filling missing optional ones with null, followed by any extra columns."""
    added_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in EXTRACT_COLUMNS.items()
        if name not in scan_df.columns
    }
    added_columns["file_name"] = without_part(
        _relative_path(scan_df.sparkSession, folder)
    )
    extra_columns = [
        quote_identifier(name) for name in scan_df.columns if name not in ROW_COLUMNS
    ]
    return scan_df.withColumns(added_columns).selectExpr(*ROW_COLUMNS, *extra_columns)


def list_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """List the extracts under a folder with size and arrival time, without opening them. Zero-byte files are omitted."""
    with storage.batched_listing(spark):
        files_df = (
            spark.read.format("binaryFile").options(**_LISTING_OPTIONS).load(folder)
        )
    extracts_df = files_df.groupBy(
        without_part(_relative_path(spark, folder)).alias("object_name")
    ).agg(
        F.sum("length").alias("size_bytes"),
        F.max("modificationTime").cast("timestamp_ntz").alias("updated_at"),
    )
    return extracts_df.filter(is_extract_name("object_name"))


def _read_typed(
    spark: SparkSession, folder: str, patterns: list[str], example: str
) -> DataFrame:
    """Read files in one pass without schema inference, deriving the schema from the header of ``example``.

    A missing required column, a mismatched header or an unparseable value fails the
    job; use ``read_raw_lines`` for such files.
    """
    with storage.batched_listing(spark):
        header = spark.read.text(example).first() or spark.read.text(patterns).first()
        if header is None:
            return create_empty_table(spark, ROW_COLUMNS)
        schema = schema_for_header(header.value, EXTRACT_COLUMNS, REQUIRED_COLUMNS)
        return _select_extract_columns(
            spark.read.schema(schema).options(**READ_OPTIONS).csv(patterns), folder
        )


def read_extracts(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Read the named extracts as typed rows, without opening any other file. ``names`` must not be empty."""
    paths = _build_escaped_paths(folder, names)
    return _read_typed(spark, folder, paths, example=paths[0])


def read_top_level_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all extracts directly in a folder as typed rows."""
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder of extracts at {folder}")
    pattern = f"{storage.escape_glob(folder)}/{EXTRACT_PREFIX}*{EXTRACT_SUFFIX}"
    names = storage.iter_folder_names(spark, folder)
    example = next(
        (
            name
            for name in names
            if name.startswith(EXTRACT_PREFIX) and name.endswith(EXTRACT_SUFFIX)
        ),
        None,
    )
    if example is None:
        return create_empty_table(spark, ROW_COLUMNS)
    return _read_typed(
        spark, folder, [pattern], *_build_escaped_paths(folder, [example])
    ).filter(is_top_level("file_name"))


def _select_line_columns(scan_df: DataFrame, folder: str) -> DataFrame:
    raw_line = F.col("value")
    line = F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)
    return scan_df.select(
        _relative_path(scan_df.sparkSession, folder).alias("file_name"),
        line.alias("line"),
    )


def read_raw_lines(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read all gzip files under a folder, or only the named ones, as ``file_name``, ``line_no`` and ``line``."""
    with storage.batched_listing(spark):
        reader = spark.read.options(**_LISTING_OPTIONS, **STRICT_OPTIONS, lineSep="\n")
        scan_df = reader.text(
            folder if names is None else _build_escaped_paths(folder, names)
        )
    return add_line_numbers(_select_line_columns(scan_df, folder))


def stream_raw_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the lines of incoming extracts. Each micro-batch holds whole files, as ``add_line_numbers`` requires."""
    reader = spark.readStream.options(
        **_LISTING_OPTIONS, **STRICT_OPTIONS, **STREAM_OPTIONS, lineSep="\n"
    )
    lines_df = _select_line_columns(
        reader.option("maxFilesPerTrigger", files_per_batch).text(folder), folder
    )
    return lines_df.filter(is_extract_name(without_part(F.col("file_name"))))


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no``. The lines must still be in their original read order.

    The lines are materialized as Parquet, which unlike gzip is splittable, so many tasks can parse a large file.
    """
    # A single task reads each gzip file from start to end, so the IDs are consecutive within a file.
    materialized_df = materialize(
        lines_df.withColumn("line_id", F.monotonically_increasing_id())
    )
    offsets_df = checkpoint(
        materialized_df.groupBy("file_name").agg(F.min("line_id").alias("first_id"))
    )
    joined_df = Lookup.of(offsets_df, "file_name").attach(materialized_df)
    return joined_df.selectExpr(
        "file_name", "line_id - first_id + 1 AS line_no", "line"
    )


def stream_extracts(
    spark: SparkSession,
    folder: str,
    *,
    header: str = DEFAULT_HEADER,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream the rows of incoming extracts. A file whose header does not match ``header`` fails its micro-batch."""
    reader = spark.readStream.schema(
        schema_for_header(header, EXTRACT_COLUMNS, REQUIRED_COLUMNS)
    )
    reader = reader.options(
        **READ_OPTIONS,
        **_LISTING_OPTIONS,
        **STREAM_OPTIONS,
        maxFilesPerTrigger=files_per_batch,
    )
    return _select_extract_columns(reader.csv(folder), folder).filter(
        is_extract_name("file_name")
    )
