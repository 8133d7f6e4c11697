"""Near-duplicate vector detection by counting collisions in sorted random projections.

The search follows Huang et al., "Query-aware locality-sensitive hashing for approximate nearest neighbor search"
(2015). Unit vectors are projected onto many random directions. In each projection, a vector collides with those in a
window centred on it. Pairs with enough collisions are verified by their exact cosine similarity.

Every window contains a fixed fraction of all vectors, so collision counting alone would be quadratic. Large groups are
therefore first partitioned into *cells* (LSH buckets) by random hyperplanes, using as many independent *layouts* (hash
tables) as the target recall requires, and collisions are counted within cells. A pair is counted only in the first
layout where it shares a cell. Cells skewed by many near-duplicates are split into blocks, and each block pair is
compared in a separate task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgauge.llm.arrays import lengths_to_offsets, concat_ranges, union_components
from mailgauge.llm.frames import (
    column,
    get_shuffle_partitions,
    assign_component_ids,
    salted_join,
    with_result_columns,
)
from mailgauge.operators.lookup import Lookup
from mailgauge.scratch import materialize

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_HALF_WINDOW = 1.7
_QUERY_BATCH_SIZE = 128
_MAX_BATCH_ELEMENTS = 1 << 18


def _normalise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension into matrix rows. Scaling first avoids overflow and underflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search parameters. A pair exactly at the threshold is found with probability at least ``recall``.

    The false-negative budget is split evenly between cell assignment and collision counting. More similar pairs are
    missed far less often.
    """

    threshold: float = 0.93
    recall: float = 0.995
    projections: int = 48
    block_size: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall lie between 0 and 1.")

    def required_collisions(self) -> int:
        """Return the highest collision cutoff that keeps a pair at the threshold within the false-negative budget."""
        p_collision = math.erf(_HALF_WINDOW / math.sqrt(2))
        n_trials = self.projections
        p_miss = 0.0
        for count in range(n_trials):
            p_miss += (
                math.comb(n_trials, count)
                * p_collision**count
                * (1 - p_collision) ** (n_trials - count)
            )
            if p_miss > (1 - self.recall) / 2:
                return count
        return n_trials

    def layouts(self, n_planes: int) -> int:
        """Return the number of layouts needed to meet the target recall with ``n_planes`` hyperplanes each."""
        p_same_cell = (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log(1 - p_same_cell))
            if n_planes
            else 1
        )

    def _directions(
        self, stream: int, count: int, unit_vectors: np.ndarray
    ) -> np.ndarray:
        return np.random.default_rng([self.seed, stream]).standard_normal(
            (count, unit_vectors.shape[1])
        )

    def cells(self, unit_vectors: np.ndarray, n_planes: int) -> np.ndarray:
        """Return each vector's cell id in each layout."""
        n_layouts = self.layouts(n_planes)
        sign_bits = (
            unit_vectors @ self._directions(0, n_layouts * n_planes, unit_vectors).T > 0
        )
        return sign_bits.reshape(len(unit_vectors), n_layouts, n_planes) @ (
            1 << np.arange(n_planes)
        )

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and target row indices for pairs that reach the required collision count."""
        directions = self._directions(1, self.projections, queries)
        centres = directions @ queries.T
        projected = directions @ targets.T
        ranks = (
            projected.argsort()
            .argsort()
            .astype(np.uint16 if len(targets) < 1 << 15 else np.uint32)
        )
        projected.sort()
        radius = _HALF_WINDOW * math.sqrt(2 - 2 * self.threshold)
        starts = np.array(
            [
                row.searchsorted(centre - radius)
                for row, centre in zip(projected, centres)
            ],
            ranks.dtype,
        )
        ends = np.array(
            [
                row.searchsorted(centre + radius)
                for row, centre in zip(projected, centres)
            ],
            ranks.dtype,
        )
        widths = ends - starts
        min_collisions = self.required_collisions()
        pairs_per_batch = _MAX_BATCH_ELEMENTS // queries.shape[1] + 1
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            counts = np.zeros(
                (len(queries[batch]), len(targets)),
                np.min_scalar_type(self.projections),
            )
            for rank, start, width in zip(
                ranks, starts[:, batch, None], widths[:, batch, None]
            ):
                # Ranks are unsigned, so one below the window wraps around to a large number.
                counts += (rank - start < width).view(np.uint8)
            left, right = np.nonzero(counts >= min_collisions)
            for i in range(0, len(left), pairs_per_batch):
                yield left[i : i + pairs_per_batch] + batch_start, right[
                    i : i + pairs_per_batch
                ]

    def link(self, block_pair: pa.Table) -> pa.Table:
        """Search within one block or between two. Return each linked point's link count and component ``root``."""
        block_pair = block_pair.sort_by(
            [("block", "ascending"), ("point", "ascending")]
        )
        points, copy_counts, blocks = (
            block_pair[name].to_numpy() for name in ("point", "copies", "block")
        )
        low, high, layout, n_planes = (
            block_pair[name][0].as_py() for name in ("low", "high", "layout", "planes")
        )
        unit_vectors = _normalise_vectors(block_pair["vector"])
        earlier_cells = self.cells(unit_vectors, n_planes)[:, :layout]
        query_idx = np.flatnonzero(blocks == low)
        target_idx = np.flatnonzero(blocks == high)
        roots = np.arange(len(points))
        link_counts = np.zeros(len(points), np.int64)
        for left, right in self.candidates(
            unit_vectors[query_idx], unit_vectors[target_idx]
        ):
            left, right = query_idx[left], target_idx[right]
            is_new_pair = (left < right) & (
                earlier_cells[left] != earlier_cells[right]
            ).all(axis=1)
            left = left[is_new_pair]
            right = right[is_new_pair]
            is_similar = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= self.threshold
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            union_components(roots, left, right)
        return pa.table(
            {"point": points, "root": points[roots], "links": link_counts}
        ).filter(link_counts > 0)


def _assign_cells(points_df: DataFrame, search: CollisionSearch) -> DataFrame:
    """Explode each point into one row per layout of its group, with its ``cell`` in that layout."""

    @F.arrow_udf("array<long>")
    def compute_cells(vectors: pa.Array, plane_counts: pa.Array) -> pa.Array:
        shapes = np.column_stack(
            [vectors.value_lengths().to_numpy(), plane_counts.to_numpy()]
        )
        shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
        sizes = np.array([search.layouts(n_planes) for _, n_planes in shapes])[
            shape_ids
        ]
        offsets = lengths_to_offsets(sizes)
        cells = np.zeros(sizes.sum(), np.int64)
        for shape_id, (_, n_planes) in enumerate(shapes):
            rows = np.flatnonzero(shape_ids == shape_id)
            cells[concat_ranges(offsets[rows], sizes[rows])] = search.cells(
                _normalise_vectors(vectors.take(rows)), n_planes
            ).ravel()
        return pa.ListArray.from_arrays(offsets, cells)

    large_groups_df = (
        points_df.groupBy("group").count().filter(F.col("count") > search.block_size)
    )
    plane_count = F.ceil(F.log2(F.col("count") * 1.5 / search.block_size)).alias(
        "planes"
    )
    planes_df = (
        Lookup.of(large_groups_df.select("group", plane_count), "group")
        .attach(points_df)
        .fillna(0, ["planes"])
    )
    return planes_df.select(
        "*", F.posexplode(compute_cells("vector", "planes")).alias("layout", "cell")
    )


def _link_similar_points(points_df: DataFrame, search: CollisionSearch) -> DataFrame:
    cell_keys = ["group", "layout", "cell"]
    cells_df = _assign_cells(
        points_df.select("point", "group", "vector", "copies"), search
    )
    skewed_df = (
        cells_df.groupBy(*cell_keys)
        .agg(F.ceil(F.count("*") / search.block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    cells_df = (
        Lookup.of(materialize(skewed_df), *cell_keys)
        .attach(cells_df)
        .fillna(1, ["blocks"])
    )
    block_pairs_df = (
        cells_df.withColumn("block", F.pmod(F.xxhash64("point"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .repartition(get_shuffle_partitions(points_df), *cell_keys, "low", "high")
    )
    grouped = block_pairs_df.groupBy(*cell_keys, "low", "high")
    return materialize(
        grouped.applyInArrow(
            lambda table: search.link(table), "point long, root long, links long"
        )
    )


def find_embedding_duplicates(
    frame: DataFrame,
    search: CollisionSearch = CollisionSearch(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity meets the threshold, within each label if one is given.

    Returns one row per input row with its id, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that id). Link counting
    and union-find run inside the tasks, and identical vectors are searched once, so pairs are never materialized.

    - A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has a null label.
    - Vectors may have any dimension, but vectors of different dimensions are not compared.
    - Duplicate rows are linked to each other. Rows that share an id are each evaluated on their own vector.
    - Rows with a null id are linked normally. A component with only null ids has a null ``component_id`` and is kept.
    - Empty input returns an empty result. Other columns are ignored, regardless of their names.
    """
    vector = column(vector_column)
    label = column(label_column) if label_column else F.lit(0)
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    digest = F.struct(
        *[
            F.xxhash64(F.lit(field), label, vector).alias(field)
            for field in ("front", "back")
        ]
    )
    vectors_df = frame.select(
        F.struct(column(id_column)).alias("row"),
        column(id_column).alias("id"),
        F.when(is_valid, digest).alias("digest"),
        F.struct(label.alias("label"), F.size(vector).alias("length")).alias("group"),
        vector.alias("vector"),
    )
    grouped = vectors_df.filter("digest IS NOT NULL").groupBy(
        "digest", "group", "vector"
    )
    points_df = grouped.agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    points_df = materialize(
        points_df.withColumn("point", F.monotonically_increasing_id())
    )

    linked_df = _link_similar_points(points_df, search)
    edges_df = materialize(
        linked_df.filter("point != root").select("point", "root").distinct()
    )
    components_df = assign_component_ids(
        points_df.select("point", "digest", "copies", "first_id"), "point", edges_df
    )
    stats_df = components_df.join(
        linked_df.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
    )
    result_df = salted_join(
        materialize(vectors_df.select("row", "id", "digest")),
        stats_df,
        ["digest"],
        by="id",
    )
    component_id = F.coalesce("component_id", "id")
    return with_result_columns(
        result_df,
        n_links=F.expr("coalesce(copies - 1, 0) + coalesce(links, 0)"),
        component_id=component_id,
        kept=F.equal_null("id", component_id),
    )
