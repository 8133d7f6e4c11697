"""Deduplicate the published ZIP list to one rural/urban flag per ZIP, and join the flags to mail records."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgauge.functions.zips import is_classified, is_five_digits, label_of, pad_zip
from mailgauge.operators.lookup import Lookup, fits_broadcast
from mailgauge.scratch import checkpoint, collect_metrics

CLASSIFICATION_COLUMNS = {
    "zip_code": "string",
    "listings": "bigint",
    "rural_urban": "string",
    "status": "string",
}
# Maps the origin and destination flag columns to the ZIP columns used as their join keys.
ENDPOINT_FLAG_COLUMNS = {"rural_urban": "orgn_zip_5", "dest_rural_urban": "dest_zip_5"}


def normalise_zip_list(zip_list: DataFrame) -> DataFrame:
    """Return the padded ``zip_code`` and ``flag`` of each row with a non-null ZIP, keeping duplicates."""
    non_null_zips = zip_list.filter(F.col("zip_code").isNotNull())
    return non_null_zips.select(
        pad_zip("zip_code").alias("zip_code"),
        F.col("forhp_rural_approximation").alias("flag"),
    )


def deduplicate_zip_flags(zip_list: DataFrame) -> DataFrame:
    """Return one row per ZIP. ``rural_urban`` is null if the ZIP has no flag or its listings ``conflict``."""
    min_flag, max_flag = F.min("flag"), F.max("flag")
    return (
        normalise_zip_list(zip_list)
        .groupBy("zip_code")
        .agg(
            F.count("*").alias("listings"),
            F.when(min_flag == max_flag, min_flag).alias("rural_urban"),
            (~min_flag.eqNullSafe(max_flag)).alias("conflict"),
        )
    )


def classify_zips(zip_list: DataFrame) -> DataFrame:
    """Return one row per ZIP with a ``status`` naming its first failed validation check, or ``ok``."""
    status = (
        F.when(~is_five_digits("zip_code"), "bad_zip")
        .when(F.col("conflict"), "conflict")
        .when(F.col("rural_urban").isNull(), "no_flag")
        .when(~is_classified(), "odd_flag")
        .otherwise("ok")
    )
    return (
        deduplicate_zip_flags(zip_list)
        .withColumn("status", status)
        .select(*CLASSIFICATION_COLUMNS)
    )


def build_flag_lookup(zip_list: DataFrame) -> Lookup:
    """Build the flag lookup with one row per ZIP, so duplicate listings cannot cause join fan-out."""
    columns = ("zip_code", "rural_urban")
    if fits_broadcast(zip_list):
        # The list is known to be small, so aggregate it in a single partition to avoid a shuffle.
        return Lookup(
            deduplicate_zip_flags(zip_list.coalesce(1)).select(*columns),
            ["zip_code"],
            small=True,
        )
    return Lookup.of(
        checkpoint(deduplicate_zip_flags(zip_list).select(*columns)), "zip_code"
    )


def compute_flags_checksum(flags: Lookup) -> str:
    """Return a checksum of the ZIP-to-flag mapping, independent of row order and duplicates in the source list."""
    checksum = F.expr("coalesce(bit_xor(xxhash64(zip_code, rural_urban)), 0)")
    return f"{collect_metrics(flags.table.dropna(), checksum=checksum)['checksum'] % 2**64:016x}"


def join_zip_flag(
    df: DataFrame, flags: Lookup, zip_column: str, flag_column: str
) -> DataFrame:
    """Add the flag of the ZIP in ``zip_column`` as ``flag_column``; null if the ZIP has none."""
    return flags.attach(df, pad_zip(zip_column), values={flag_column: "rural_urban"})


def join_endpoint_flags(
    df: DataFrame, flags: Lookup, required_columns: Collection[str]
) -> DataFrame:
    """Add the ``ENDPOINT_FLAG_COLUMNS`` listed in ``required_columns``. Both joins reuse the same broadcast."""
    for flag_column, zip_column in ENDPOINT_FLAG_COLUMNS.items():
        if flag_column in required_columns:
            df = join_zip_flag(df, flags, zip_column, flag_column)
    return df


def join_origin_flag(df: DataFrame, flags: Lookup) -> DataFrame:
    return join_endpoint_flags(df, flags, ["rural_urban"])


def join_origin_dest_flags(df: DataFrame, flags: Lookup) -> DataFrame:
    return join_endpoint_flags(df, flags, ENDPOINT_FLAG_COLUMNS)


def label_both_ends(df: DataFrame, flags: Lookup) -> DataFrame:
    """Add the display labels ``origin_label`` and ``dest_label``."""
    labels = {
        "origin_label": label_of("rural_urban"),
        "dest_label": label_of("dest_rural_urban"),
    }
    return (
        join_origin_dest_flags(df, flags)
        .withColumns(labels)
        .drop("rural_urban", "dest_rural_urban")
    )


def compare_editions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each ZIP's ``old`` and ``new`` classification and flag ``action``: insert, update, delete or same."""

    def nest_classification(edition: DataFrame, alias: str) -> DataFrame:
        return edition.select(
            "zip_code", F.struct("listings", "rural_urban", "status").alias(alias)
        )

    action = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .when(F.equal_null("old.rural_urban", "new.rural_urban"), "same")
        .otherwise("update")
    )
    return (
        nest_classification(old_df, "old")
        .join(nest_classification(new_df, "new"), "zip_code", "full")
        .withColumn("action", action)
    )
