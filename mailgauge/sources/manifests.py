"""File manifests: the publisher's index, the download tracker and the processed-file log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge import storage
from mailgauge.schemas import INDEX_COLUMNS, PATH_COLUMNS, to_ddl
from mailgauge.sources.stamps import CorruptStateError
from mailgauge.sources.tables import STRICT_OPTIONS, create_empty_table

# Each JSON array is read or written by a single task, so large manifests are split into pages of about this size.
NAMES_PER_PAGE = 100_000


def read_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of objects with a ``path``. A missing ``entry_no`` defaults to the position in the array."""
    entries_df = (
        spark.read.schema(to_ddl(INDEX_COLUMNS))
        .options(multiLine=True, mode="FAILFAST")
        .json(path)
    )
    return entries_df.withColumn(
        "entry_no", F.coalesce("entry_no", F.monotonically_increasing_id() + 1)
    )


def read_tracker(spark: SparkSession, path: str) -> DataFrame:
    """Read the completed downloads, one per line. Return an empty DataFrame if the tracker does not exist yet."""
    return (
        spark.read.text(path).toDF("path")
        if storage.exists(spark, path)
        else create_empty_table(spark, PATH_COLUMNS)
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read file names into a ``path`` column from a JSON string array or a folder of them. Raise on other content."""
    json_df = spark.read.options(**STRICT_OPTIONS).text(path, wholetext=True)
    pages_df = json_df.select(F.from_json("value", "array<string>").alias("names"))
    corrupt_df = pages_df.filter("names IS NULL OR exists(names, name -> name IS NULL)")
    if not storage.size(spark, path) or not corrupt_df.isEmpty():
        raise CorruptStateError(f"{path} is not a JSON array of file names")
    return pages_df.select(F.explode("names").alias("path"))


def write_name_arrays(files: DataFrame, count: int, folder: str) -> None:
    """Overwrite a folder with ``count`` distinct file names, hash-partitioned into JSON arrays, one per file."""
    num_pages = count // NAMES_PER_PAGE + 1
    # The null row ensures that empty input still produces an array; collect_list drops the null itself.
    names_df = files.select("path").union(files.sparkSession.sql("SELECT string(NULL)"))
    pages_df = names_df.groupBy(F.expr(f"pmod(xxhash64(path), {num_pages})")).agg(
        F.expr("to_json(sort_array(collect_list(path))) AS value")
    )
    pages_df.select("value").write.mode("overwrite").option(
        "maxRecordsPerFile", 1
    ).text(folder)


def merge_manifests(spark: SparkSession, folder: str, path: str) -> None:
    """Merge a folder's JSON arrays into a single-array file, page by page. Its size in bytes equals the folder's."""
    pages = sorted(
        name
        for name in storage.iter_folder_names(spark, folder)
        if name.startswith("part-")
    )

    def read_json_fragment(page: str) -> str:
        names = storage.read_text(spark, f"{folder}/{page}").strip()[1:-1]
        return f"{'[' if page == pages[0] else ' '}{names}{']' if page == pages[-1] else ','}\n"

    storage.write_text(spark, path, map(read_json_fragment, pages))
