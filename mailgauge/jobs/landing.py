"""Land delivered files as the Parquet tables that the named queries read.

Gzip CSV is slow to decode and does not support pruning, so it is converted once for repeated querying.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge.jobs.file_log import FileLog
from mailgauge.jobs.incremental import LOG_FOLDER, ZIP_LIST_FILE
from mailgauge.operators.inventory import filter_extract_objects
from mailgauge.schemas import OBJECT_COLUMNS, ROW_COLUMNS
from mailgauge.sources.deliveries import FolderExtractSource
from mailgauge.sources.extract_files import list_extracts, read_raw_lines
from mailgauge.sources.manifests import read_file_index, read_tracker
from mailgauge.sources.tables import replace_table_in_chunks, replace_table
from mailgauge.sources.zip_list import read_zip_list

# Reader for each table that has its own source location.
READERS = {
    "rural_zips": read_zip_list,
    "rural_zips_revised": read_zip_list,
    "file_index": read_file_index,
    "download_tracker": read_tracker,
    "extract_lines": read_raw_lines,
}


def _deduplicate_extracts(inventory: DataFrame) -> DataFrame:
    """Return the latest row for each extract, since an inventory may list several versions of an object."""
    typed = filter_extract_objects(inventory).select(
        *[F.col(name).cast(dtype) for name, dtype in OBJECT_COLUMNS.items()]
    )
    latest = typed.groupBy("object_name").agg(
        F.max(F.struct("updated_at", "size_bytes")).alias("latest")
    )
    return latest.select("object_name", "latest.size_bytes", "latest.updated_at")


def land_tables(
    spark: SparkSession,
    store: str,
    tables: str,
    quarantine: str | None = None,
    inventory: DataFrame | None = None,
    **locations: str,
) -> None:
    """Overwrite the tables in ``tables`` with a store's extracts, listing, log and ZIP list, values unchanged.

    ``locations`` gives source paths for additional tables in ``READERS``, or overrides the ZIP list path. With a
    ``quarantine`` folder, extracts may have inconsistent headers and malformed lines. An ``inventory`` of object
    names, sizes and timestamps, if given, is used instead of listing the store.
    """
    objects = (
        list_extracts(spark, store)
        if inventory is None
        else _deduplicate_extracts(inventory)
    )
    for name, location in {
        "rural_zips": f"{store}/{ZIP_LIST_FILE}",
        **locations,
    }.items():
        replace_table(READERS[name](spark, location), f"{tables}/{name}.parquet")
    replace_table(
        FileLog(spark, f"{store}/{LOG_FOLDER}").read(),
        f"{tables}/processed_log.parquet",
    )

    # Read only the files in the persisted listing, so the tables stay consistent if more files arrive mid-run.
    listing = replace_table(objects, f"{tables}/bucket_objects.parquet")
    source = FolderExtractSource(spark, store, listing, quarantine)
    chunks = (chunk.select(*ROW_COLUMNS) for chunk in source.portions(source.files()))
    replace_table_in_chunks(spark, chunks, f"{tables}/extracts.parquet", ROW_COLUMNS)
