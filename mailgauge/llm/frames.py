"""DataFrame transformations shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgauge.functions import as_column
from mailgauge.operators.components import connected_components
from mailgauge.schemas import quote_identifier
from mailgauge.scratch import materialize

SALTS = 1024
SIEVE_WORDS = 1 << 20


def column(name: str) -> Column:
    """Return the column with this exact name, quoting any special characters."""
    return F.col(quote_identifier(name))


def documents(
    frame: DataFrame, id_column: str, text_column: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Project a corpus to the internal schema: ``id``, binary ``text`` and a ``row`` struct of passthrough columns.

    All other columns are dropped to avoid name collisions with an operator's own columns.
    """
    return frame.select(
        F.struct(*map(column, dict.fromkeys([id_column, *carry]))).alias("row"),
        column(id_column).alias("id"),
        column(text_column).cast("binary").alias("text"),
    )


def with_result_columns(frame: DataFrame, *names: str, **computed: Column) -> DataFrame:
    """Select the fields of ``row``, then the results. A result replaces any passthrough column of the same name."""
    results = {name: F.col(name) for name in names} | computed
    passthrough_names = [
        name
        for name in frame.schema["row"].dataType.names
        if name.lower() not in results
    ]
    output_columns = {name: F.col("row")[name] for name in passthrough_names} | results
    return frame.select(*[expr.alias(name) for name, expr in output_columns.items()])


def get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    by: str,
    how: str = "left",
) -> DataFrame:
    """Join rows with possibly skewed join keys to a lookup table of any size that is unique on those keys.

    Rows are salted by hashing the ``by`` column. Each lookup row is replicated only for the salts that occur with
    its key, so rare keys cost nothing extra. ``rows`` is scanned twice.
    """
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(by), F.lit(SALTS)))
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def split_by_candidate_keys(
    rows: DataFrame, key: Column | str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those whose key may be in the single-column ``keys_df`` and the rest.

    This prefilters texts for a join that needs only a few of them. It broadcasts a Bloom-style bitmap of at most
    ``SIEVE_WORDS`` words, regardless of the key count. False positives rise as it fills; there are no false negatives.
    """

    def hash_to_bitmap(value: Column) -> tuple[Column, Column]:
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(value), F.lit(64))
        )
        return F.pmod(F.xxhash64(value), F.lit(SIEVE_WORDS)), bit_mask

    word_idx, bit_mask = hash_to_bitmap(column(keys_df.columns[0]))
    bitmap_df = keys_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    word_idx, bit_mask = hash_to_bitmap(as_column(key))
    joined_df = rows.join(F.broadcast(bitmap_df), word_idx == F.col("_word"), "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(may_match).drop("_word", "_bits"), joined_df.filter(
        ~may_match
    ).drop("_word", "_bits")


def assign_component_ids(nodes: DataFrame, key: str, links: DataFrame) -> DataFrame:
    """Replace each node's ``first_id`` with ``component_id``, the smallest ``first_id`` in its connected component."""
    components_df = connected_components(links).withColumnRenamed("node", key)
    members_df = materialize(nodes.select(key, "first_id").join(components_df, key))
    component_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    linked_df = salted_join(members_df, component_ids_df, ["component"], by=key).select(
        key, "component_id"
    )
    result_df = nodes.join(linked_df, key, "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )
    return result_df.drop("first_id")
