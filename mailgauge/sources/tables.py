"""Read and write partitioned and unpartitioned Parquet tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailgauge import storage
from mailgauge.schemas import to_ddl

# Fail on corrupt or missing files regardless of session config, since skipping them would silently drop rows.
STRICT_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
# By default a stream would skip a file that was copied in with a modification time over a week old.
STREAM_OPTIONS = {"maxFileAge": "36500d"}
REPLACED, DRAFTS = "_replaced", "_drafts"


def create_empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so unions and joins with it are optimized away."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS array<struct<{to_ddl(columns)}>>))")
        .limit(0)
    )


def read_table(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read a table that must exist. The explicit schema avoids a schema inference job."""
    return spark.read.schema(to_ddl(columns)).options(**STRICT_OPTIONS).parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream the table's files in micro-batches of about ``batch_bytes``."""
    # The streaming file source requires a folder or a glob; using a glob lets the path also refer to a single file.
    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    reader = spark.readStream.schema(to_ddl(columns)).options(
        **STRICT_OPTIONS, **STREAM_OPTIONS
    )
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
        f"{parent}/{{{name}}}"
    )


def add_batch(rows: DataFrame, path: str, number: int) -> None:
    """Idempotently write rows to the table's ``batch=<number>`` partition.

    Each file becomes visible once, fully written, and is never replaced, so ``stream_batches`` sees each row
    exactly once even if the batch is replayed.
    """
    spark = rows.sparkSession
    partition_path = f"{path}/batch={number}"
    staging_path = f"{path}/{DRAFTS}/{number}"
    if not storage.exists(spark, partition_path):
        rows.write.mode("overwrite").parquet(staging_path)
        storage.move(spark, staging_path, partition_path)
    elif storage.exists(spark, staging_path):
        # Folder renames are not atomic on object stores, so finish any move that was interrupted.
        for name in set(storage.iter_folder_names(spark, staging_path)) - set(
            storage.iter_folder_names(spark, partition_path)
        ):
            storage.move(spark, f"{staging_path}/{name}", f"{partition_path}/{name}")


def stream_batches(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Stream the rows that ``add_batch`` writes to a table. The table need not exist yet."""
    return stream_table(spark, f"{storage.escape_glob(path)}/batch=*", columns)


def replace_table_in_chunks(
    spark: SparkSession,
    chunks: Iterable[DataFrame],
    path: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Replace the table with the chunks and read it back. With no chunks, write an empty table with ``columns``.

    The rows are written to a staging folder and swapped in only when complete, so a failed run leaves the
    table intact. The previous table is kept in the sibling ``REPLACED`` folder.
    """
    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    staging_path = (
        f"{storage.create_temp_folder(spark, f'{parent}/{REPLACED}', 'draft')}/rows"
    )
    fields = {}
    for chunk_df in chunks:
        chunk_df.write.mode("append").parquet(staging_path)
        fields |= {field.name: field for field in chunk_df.schema}
    if not fields:
        return replace_table(create_empty_table(spark, columns), path)
    with storage.moving(
        spark,
        [
            (path, f"{parent}/{REPLACED}/{storage.make_timestamped_name(name)}"),
            (staging_path, path),
        ],
    ):
        return spark.read.schema(StructType(list(fields.values()))).parquet(
            storage.escape_glob(path)
        )


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table with a single DataFrame. See ``replace_table_in_chunks``."""
    return replace_table_in_chunks(rows.sparkSession, [rows], path, dict(rows.dtypes))


def read_partitioned(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a partitioned table, or return an empty DataFrame if it has not been written yet."""
    if not storage.exists(spark, path):
        return create_empty_table(spark, columns)
    with storage.batched_listing(spark):
        return read_table(spark, path, columns).select(*columns)


def repartition_for_write(
    rows: DataFrame, partition_column: str, salt_buckets: int = 1
) -> DataFrame:
    """Rebalance rows for a partitioned write, producing few files per partition while splitting skewed ones.

    Spark splits by compressed size, which underestimates highly repetitive data. Use ``salt_buckets`` to
    also distribute each partition across several tasks up front.
    """
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % salt_buckets)
    return salted_df.hint("rebalance", partition_column, "_salt").drop("_salt")


def overwrite_partitions(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Spark commits the new files only after the last task has finished, so lost tasks can be retried.
    The rows must not be read from the target table, so that an interrupted commit can be rerun.
    """
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_columns).parquet(path)
