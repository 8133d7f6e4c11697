"""Filter documents by the results of a deduplication operator, using only DataFrame functions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailgauge.llm.frames import column, split_by_candidate_keys
from mailgauge.scratch import materialize


def deduplicate_rows(
    df: DataFrame,
    dedup_fn: Callable[..., DataFrame],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``dedup_fn`` marks as ``kept``, preserving all columns.

    Only one row is retained per id and text. Most rows have no duplicate and are not shuffled.
    """
    keyed_df = df.select(
        F.struct("*").alias("whole"),
        column(id_column).alias("id"),
        column(text_column).alias("text"),
    ).withColumn(
        "key",
        F.struct("id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("version")),
    )
    flagged_df = dedup_fn(keyed_df, id_column="id", text_column="text", carry=["key"])
    key_stats_df = flagged_df.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_keys_df = materialize(
        key_stats_df.filter("NOT kept OR rows > 1").select("key", "kept")
    )

    candidates_df, unique_df = split_by_candidate_keys(
        keyed_df.select("whole", "key"), "key", duplicate_keys_df.select("key")
    )
    # Rank before joining so that each task emits only one row for a heavily duplicated key.
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("whole").cast("string")))
    )
    first_rows_df = candidates_df.withColumn("rank", rank).filter("rank = 1")
    deduped_df = first_rows_df.join(
        duplicate_keys_df.filter("NOT kept"), "key", "left_anti"
    )
    return unique_df.select("whole.*").union(deduped_df.select("whole.*"))
