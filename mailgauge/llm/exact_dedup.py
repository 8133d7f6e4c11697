"""Exact duplicate detection for documents, using only DataFrame functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgauge.llm.frames import (
    documents,
    split_by_candidate_keys,
    salted_join,
    with_result_columns,
)
from mailgauge.scratch import materialize

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(
    frame: DataFrame,
    keep: str = "smallest",
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Group documents by a 128-bit content hash and mark the ``smallest`` or ``largest`` id of each text as kept.

    Texts within a group are compared byte for byte, so hash collisions cannot cause false duplicates. Only texts in
    multi-row groups are shuffled for this, and partial aggregation sends each distinct text once per task.

    Returns one row per input row with its id, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept``.

    - Null text is treated as empty. Texts of any length are compared without truncation or normalisation.
    - Duplicate rows all count towards ``group_size``, and every row whose id equals ``keep_id`` is ``kept``.
    - A row with a null id is kept only if all rows with that text have null ids; ``keep_id`` is then null.
    - Empty input returns an empty result. Other columns are ignored, regardless of their names.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(
            f"keep must be one of {sorted(_KEEP_AGGREGATES)}, not {keep!r}."
        )

    def aggregate_by_text(df: DataFrame) -> DataFrame:
        return df.groupBy("digest", "text").agg(
            _KEEP_AGGREGATES[keep]("id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )

    def find_duplicate_digests(df: DataFrame) -> DataFrame:
        return df.groupBy("digest").count().filter("count > 1").select("digest")

    docs_df = documents(frame, id_column, text_column, carry).withColumn(
        "text", F.coalesce("text", F.lit(b""))
    )
    docs_df = docs_df.withColumn("digest", content_hash(F.col("text")))
    hashed_df = materialize(docs_df.drop("text"))
    candidates_df, _ = split_by_candidate_keys(
        docs_df, "digest", find_duplicate_digests(hashed_df)
    )
    groups_df = materialize(aggregate_by_text(candidates_df).drop("text"))

    collisions_df = find_duplicate_digests(groups_df)
    if collisions_df.isEmpty():
        result_df = salted_join(hashed_df, groups_df, ["digest"], by="id")
    else:
        # On a hash collision the digest is ambiguous, so the join key must include the text.
        ambiguous_df, _ = split_by_candidate_keys(docs_df, "digest", collisions_df)
        _, unambiguous_df = split_by_candidate_keys(hashed_df, "digest", collisions_df)
        resolved_df = salted_join(
            ambiguous_df, aggregate_by_text(ambiguous_df), ["digest", "text"], by="id"
        ).drop("text")
        result_df = salted_join(
            unambiguous_df, groups_df, ["digest"], by="id"
        ).unionByName(resolved_df)

    keep_id = F.coalesce("keep_id", "id")
    return with_result_columns(
        result_df,
        keep_id=keep_id,
        group_size=F.coalesce("group_size", F.lit(1)),
        kept=F.equal_null("id", keep_id),
    )
