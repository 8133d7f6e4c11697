"""Detect near-duplicate documents using SimHash fingerprints and BK-trees.

Searching every tree with every fingerprint would be quadratic, so fingerprints are split into blocks of bits, as
in Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007). Two fingerprints within Hamming
distance ``r`` differ in at most ``r`` blocks, so they share a *bucket* for some combination of blocks. Each bucket is
split into shards of bounded size, with one tree per shard, probed by the bucket's fingerprints. No match is missed.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgauge.llm import bk_trees
from mailgauge.llm.arrays import (
    lengths_to_offsets,
    iter_byte_slices,
    flatten_bytes,
    concat_ranges,
    split_words,
    iter_text_chunks,
    union_components,
)
from mailgauge.llm.frames import (
    documents,
    get_shuffle_partitions,
    split_by_candidate_keys,
    assign_component_ids,
    salted_join,
    with_result_columns,
)
from mailgauge.scratch import materialize, collect_metrics

SEED = 42
# Each node takes 16 bytes plus at most 32 bytes of row overhead, so the broadcast stays under 25 MB.
MAX_BROADCAST_NODES = 500_000


def _hash_shingles(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count of each text."""
    words = split_words(texts)
    data, offsets = flatten_bytes(words.values)
    lowercased = data | ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    normalized = np.insert(lowercased, offsets[1:], ord(" "))
    word_starts = offsets + np.arange(len(offsets))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle + 1, word_counts > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle), shingle_counts)
    shingles = iter_byte_slices(normalized, word_starts[starts], word_starts[ends] - 1)
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(starts)
        ),
        shingle_counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    result = np.zeros(len(counts), np.uint64)
    non_empty = np.flatnonzero(counts)
    starts = lengths_to_offsets(counts)[non_empty]
    for bit in map(np.uint64, range(64)):
        bit_counts = np.add.reduceat(hashes >> bit & np.uint64(1), starts).astype(
            np.int64
        )
        result[non_empty[2 * bit_counts > counts[non_empty]]] |= np.uint64(1) << bit
    return result


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each window of ``shingle`` words, or
    the entire text if it is shorter, is joined with spaces and hashed with XXH64. A bit is set if it is set in more
    than half of the hashes. Null texts and texts without words return 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                _majority_bits(*_hash_shingles(texts[chunk], shingle))
                for chunk in iter_text_chunks(texts, 1 << 18)
            ]
            yield pa.array(np.concatenate(results).view(np.int64))

    return simhash_udf(text.cast("binary"))


def _bucket_masks(blocks: int, radius: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``blocks - radius`` blocks."""
    block_masks = [
        (1 << 64 * (block + 1) // blocks) - (1 << 64 * block // blocks)
        for block in range(blocks)
    ]
    return (
        np.array(list(map(sum, combinations(block_masks, blocks - radius))), np.uint64)
        .view(np.int64)
        .tolist()
    )


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy().view(np.uint64), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _build_shard_trees(
    values: DataFrame, masks: list[int], shard_size: int
) -> DataFrame:
    """Build a BK-tree for each shard of every bucket that holds more than one fingerprint."""
    buckets = F.array(
        *[
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        ]
    )
    entries_df = values.select("fingerprint", F.explode(buckets).alias("bucket"))
    sizes_df = materialize(entries_df.groupBy("bucket").count().filter("count > 1"))
    entries_df, _ = split_by_candidate_keys(
        entries_df, "bucket", sizes_df.select("bucket")
    )
    shard = F.pmod(
        F.xxhash64("fingerprint"), F.ceil(F.col("count") / shard_size)
    ).alias("shard")
    members = F.sort_array(F.collect_list("fingerprint")).alias("members")
    shards_df = (
        salted_join(entries_df, sizes_df, ["bucket"], "fingerprint", "inner")
        .groupBy("bucket", shard)
        .agg(members)
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forest = bk_trees.build_forest(*_flatten_lists(batch["members"]))
            nodes, edges = (
                pa.ListArray.from_arrays(forest.bounds, array.view(np.int64))
                for array in forest[:2]
            )
            yield pa.record_batch(
                {
                    "bucket": batch["bucket"],
                    "shard": batch["shard"],
                    "nodes": nodes,
                    "edges": edges,
                }
            )

    return materialize(
        shards_df.mapInArrow(
            build_trees, "bucket long, shard long, nodes array<long>, edges array<long>"
        )
    )


def _find_fingerprint_edges(trees_df: DataFrame, radius: int) -> DataFrame:
    """Return a sparse edge list with the same connected components as all fingerprint pairs within ``radius``."""

    def probe_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (nodes, offsets), (probes, probe_offsets) = _flatten_lists(
                batch["nodes"]
            ), _flatten_lists(batch["probes"])
            forest = bk_trees.BKForest(
                nodes, _flatten_lists(batch["edges"])[0], offsets
            )
            values, vertex_ids = np.unique(
                np.concatenate([probes, nodes]).view(np.int64), return_inverse=True
            )
            roots = np.arange(len(values))
            tree_indices = np.repeat(np.arange(len(batch)), np.diff(probe_offsets))
            for probe_indices, match_indices in bk_trees.search(
                forest, probes, tree_indices, radius
            ):
                union_components(
                    roots,
                    vertex_ids[probe_indices],
                    vertex_ids[len(probes) + match_indices],
                )
            is_non_root = values != values[roots]
            yield pa.record_batch(
                {
                    "fingerprint": values[is_non_root],
                    "other": values[roots[is_non_root]],
                }
            )

    # Each pair of shards only needs one comparison, so a shard probes its own tree and those of lower-numbered shards.
    target_shards = F.explode(F.sequence(F.lit(0), "shard")).alias("shard")
    probes_df = trees_df.select(
        "bucket",
        F.col("shard").alias("home"),
        F.col("nodes").alias("probes"),
        target_shards,
    )
    if (
        collect_metrics(trees_df.select("nodes"), nodes=F.sum(F.size("nodes")))["nodes"]
        or 0
    ) <= MAX_BROADCAST_NODES:
        probes_df = probes_df.repartition(
            get_shuffle_partitions(trees_df), "bucket", "home", "shard"
        )
        trees_df = F.broadcast(trees_df)
    shard_pairs_df = probes_df.join(trees_df, ["bucket", "shard"]).select(
        "probes", "nodes", "edges"
    )
    return materialize(
        shard_pairs_df.mapInArrow(
            probe_trees, "fingerprint long, other long"
        ).distinct()
    )


def cluster_fingerprints(
    rows: DataFrame, radius: int, blocks: int, shard_size: int
) -> DataFrame:
    """Cluster rows by ``fingerprint`` and add ``component_id``, the smallest ``id`` in each connected component."""
    if not 0 <= radius < blocks <= 64:
        raise ValueError(
            "There must be more blocks than differing bits, and at most 64."
        )
    fingerprints_df = materialize(
        rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    edges_df = _find_fingerprint_edges(
        _build_shard_trees(fingerprints_df, _bucket_masks(blocks, radius), shard_size),
        radius,
    )
    return salted_join(
        rows,
        assign_component_ids(fingerprints_df, "fingerprint", edges_df),
        ["fingerprint"],
        by="id",
    )


def simhash_duplicates(
    frame: DataFrame,
    shingle: int = 3,
    radius: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
    blocks: int | None = None,
    shard_size: int = 1024,
) -> DataFrame:
    """Cluster documents whose fingerprints are linked, directly or transitively, within Hamming distance ``radius``.

    Each input row yields its id, the ``carry`` columns, its ``fingerprint``, ``component_id`` (the smallest id in
    its cluster) and ``kept`` (whether the row has that id). ``blocks``, which defaults to ``radius + 3``,
    and ``shard_size`` only affect performance.

    - Null texts and texts without words have fingerprint 0 and are clustered normally. Long texts are not truncated.
    - Duplicate rows and rows that share an id are each evaluated on their own text.
    - Rows with a null id are clustered normally. A cluster with only null ids has a null ``component_id`` and is kept.
    - Empty input returns an empty result. Other columns are ignored, regardless of their names.
    """
    docs_df = documents(frame, id_column, text_column, carry)
    docs_df = materialize(
        docs_df.select(
            "row", "id", fingerprint(F.col("text"), shingle).alias("fingerprint")
        )
    )
    clusters_df = cluster_fingerprints(
        docs_df, radius, blocks or radius + 3, shard_size
    )
    return with_result_columns(
        clusters_df,
        "fingerprint",
        "component_id",
        kept=F.equal_null("id", "component_id"),
    )
