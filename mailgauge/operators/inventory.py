"""Track files from the publisher's index through download, storage and summarisation.

File lists are DataFrames, so membership is checked with joins rather than loops over file names.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgauge.functions.digests import row_hash
from mailgauge.functions.file_names import file_number, is_extract_name, is_top_level
from mailgauge.functions.measures import sum_or_zero
from mailgauge.operators.lookup import Lookup
from mailgauge.operators.ordering import add_running_total
from mailgauge.schemas import EXTRACT_COLUMNS
from mailgauge.scratch import checkpoint


def filter_rows_by_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return rows from the files listed in ``path``. Duplicate paths do not produce duplicate rows."""
    return Lookup.of(files_df.select("path"), "path").attach(
        df, "file_name", how="left_semi"
    )


def filter_extract_objects(objects_df: DataFrame) -> DataFrame:
    """Filter an object store listing to extract files."""
    return objects_df.filter(is_extract_name("object_name"))


def select_extract_paths(objects_df: DataFrame) -> DataFrame:
    return filter_extract_objects(objects_df).select(F.col("object_name").alias("path"))


def discover_extracts(objects_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return extract files, marked ``top_level`` if the full analysis reads them and ``is_new`` if not logged."""
    files_df = filter_extract_objects(objects_df).join(
        log_df.select("path").distinct(), F.col("object_name") == F.col("path"), "left"
    )
    return files_df.withColumns(
        {"top_level": is_top_level("object_name"), "is_new": F.isnull("path")}
    ).drop("path")


def with_arrival_time(df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Return rows from stored extract files, adding each file's storage timestamp as ``arrived_at``."""
    arrival_lookup = Lookup.of(
        filter_extract_objects(objects_df).select("object_name", "updated_at"),
        "object_name",
    )
    return arrival_lookup.attach(
        df, "file_name", values={"arrived_at": "updated_at"}, how="inner"
    )


def build_download_worklist(index_df: DataFrame, tracker_df: DataFrame) -> DataFrame:
    """Return index entries not yet downloaded, with their ``position`` by file number and then index order."""
    downloaded_lookup = Lookup.of(
        tracker_df.select("path").distinct(), "path", bound=tracker_df
    )
    pending_df = downloaded_lookup.attach(
        index_df.filter(F.isnotnull("path")), how="left_anti"
    )
    numbered_df = pending_df.select(
        "entry_no", "path", file_number("path").alias("file_number")
    )
    order_by = [F.col("file_number").asc_nulls_last(), "entry_no"]
    return (
        add_running_total(numbered_df, F.lit(1), order_by)
        .drop("total")
        .withColumnRenamed("running", "position")
    )


def find_missing_file_numbers(objects_df: DataFrame) -> DataFrame:
    """Find gaps in the numbering of stored extracts, which reveal missing files even if the index omits them."""
    names_df = filter_extract_objects(objects_df).select(
        F.substring_index("object_name", "/", -1).alias("name")
    )
    numbers_df = (
        names_df.filter("name RLIKE '[0-9]'")
        .select(file_number("name").alias("number"))
        .dropna()
        .distinct()
    )
    # Gaps and islands: number minus position is constant within a run of consecutive numbers.
    islands = add_running_total(numbers_df, F.lit(1), ["number"]).groupBy(
        F.col("number") - F.col("running")
    )
    island_bounds_df = islands.agg(
        F.expr(
            "struct(max(running) AS position, max(number) AS below, NULL AS above) AS last"
        ),
        F.expr(
            "struct(min(running) - 1 AS position, NULL AS below, min(number) AS above) AS first"
        ),
    )
    # A gap lies between the last number of one island and the first of the next.
    bounds_by_position = island_bounds_df.selectExpr(
        "inline(array(last, first))"
    ).groupBy("position")
    gaps_df = bounds_by_position.agg(
        F.max("below").alias("below"), F.max("above").alias("above")
    ).dropna()
    return gaps_df.selectExpr(
        "below + 1 AS first_missing",
        "above - 1 AS last_missing",
        "above - below - 1 AS files",
    )


def _sum_amounts_by_path(**sources: DataFrame) -> DataFrame:
    """Sum ``amount`` by path, with one column per source. The sum is null if the source does not list the path."""
    source_dfs = [
        df.select("path", F.col("amount").alias(name)) for name, df in sources.items()
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )
    return (
        union_df.filter(F.col("path").isNotNull())
        .groupBy("path")
        .agg(*[F.sum(name).alias(name) for name in sources])
    )


def _select_path_amounts(
    df: DataFrame, path_col: str = "path", amount_col: str | None = None
) -> DataFrame:
    return df.select(
        F.col(path_col).alias("path"),
        (F.col(amount_col) if amount_col else F.lit(1)).alias("amount"),
    )


def backlog_counts(
    index_df: DataFrame, tracker_df: DataFrame, objects_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Count published, downloaded, stored, summarised and pending files. Always returns one row."""
    paths_df = _sum_amounts_by_path(
        indexed=_select_path_amounts(index_df),
        tracked=_select_path_amounts(tracker_df),
        size=_select_path_amounts(
            filter_extract_objects(objects_df), "object_name", "size_bytes"
        ),
        logged=_select_path_amounts(log_df),
    )
    new_size = F.when(F.col("logged").isNull(), F.col("size"))
    return paths_df.agg(
        sum_or_zero("indexed").alias("index_entries"),
        sum_or_zero(F.when(F.col("tracked").isNull(), F.col("indexed"))).alias(
            "remaining_entries"
        ),
        F.count("tracked").alias("tracked_paths"),
        F.count("size").alias("stored_files"),
        F.count(new_size).alias("new_files"),
        sum_or_zero(new_size).alias("new_bytes"),
        sum_or_zero("logged").alias("logged_entries"),
        (sum_or_zero("logged") + F.count(new_size)).alias("logged_after_run"),
    )


def reconcile_files(
    index_df: DataFrame,
    tracker_df: DataFrame,
    objects_df: DataFrame,
    log_df: DataFrame,
    extract_df: DataFrame,
) -> DataFrame:
    """For each file in any source, report which sources list it and how many rows it contributed."""
    paths_df = _sum_amounts_by_path(
        indexed=_select_path_amounts(index_df),
        tracked=_select_path_amounts(tracker_df),
        stored=_select_path_amounts(objects_df, "object_name"),
        logged=_select_path_amounts(log_df),
        extract_rows=_select_path_amounts(
            extract_df.groupBy("file_name").count(), "file_name", "count"
        ),
    )
    # The store also holds outputs and marker files; include those only if another source lists them.
    in_other_source = F.coalesce(
        "indexed", "tracked", "logged", "extract_rows"
    ).isNotNull()
    return paths_df.filter(
        (F.col("path") != "") & (in_other_source | is_extract_name("path"))
    ).select(
        "path",
        *[
            F.col(name).isNotNull().alias(name)
            for name in ("indexed", "tracked", "stored", "logged")
        ],
        F.coalesce("extract_rows", F.lit(0)).alias("extract_rows"),
    )


def redelivered_files(df: DataFrame) -> DataFrame:
    """Find files with identical rows in any order, labelled with the first file name in their duplicate group.

    Each file is fingerprinted by its row count and the sum of its 128-bit row hashes. The sum ignores order but
    not duplicate rows, and is aggregated map-side, so files are never shuffled whole or compared pairwise.
    """
    hash_cols = {f"hash_{seed}": row_hash(EXTRACT_COLUMNS, seed) for seed in (1, 2)}
    # Split each hash into signed 16-bit words so the 64-bit sums do not overflow.
    word_sums = [
        F.expr(f"sum(shiftright(shiftleft({name}, {shift}), 48))")
        for name in hash_cols
        for shift in range(0, 64, 16)
    ]
    by_file = df.withColumns(hash_cols).groupBy("file_name")
    fingerprints_df = checkpoint(
        by_file.agg(F.count("*").alias("file_rows"), F.array(*word_sums).alias("sums"))
    )

    groups_df = fingerprints_df.groupBy("file_rows", "sums").agg(
        F.min("file_name").alias("first_name"), F.count("*").alias("files")
    )
    duplicates_df = Lookup.of(
        groups_df.filter("files > 1"), "file_rows", "sums", bound=fingerprints_df
    ).attach(fingerprints_df, how="inner")
    return duplicates_df.select("file_name", "first_name", "files", "file_rows")


def get_arrival_lag_by_period(
    df: DataFrame, objects_df: DataFrame, late_after_days: int = 28
) -> DataFrame:
    """Compute the lag between the start of each reporting week and the date its rows were stored."""
    counts_df = (
        df.filter(F.col("period_start").isNotNull())
        .groupBy("file_name", "period_start")
        .count()
    )
    arrivals_df = counts_df.join(objects_df, F.col("file_name") == F.col("object_name"))
    row_count = F.col("count")
    delay_days = F.datediff(F.to_date("updated_at"), "period_start")
    return arrivals_df.groupBy("period_start").agg(
        F.sum(row_count).alias("records"),
        F.count("*").alias("files"),
        sum_or_zero(F.when(delay_days > late_after_days, row_count)).alias(
            "late_records"
        ),
        (F.sum(row_count * delay_days) / F.sum(row_count)).alias("avg_delay_days"),
        F.max(delay_days).alias("max_delay_days"),
    )
