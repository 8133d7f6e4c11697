"""Pack items into a small number of fixed-capacity sequences using hierarchical residual packing.

Items are hash-partitioned into groups, and each group is packed with best-fit decreasing. Nearly full bins are
final. Underfull bins are promoted up a tree of groups, where each becomes an item in the next best-fit round.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgauge.llm.arrays import release_memory
from mailgauge.llm.frames import column, with_result_columns
from mailgauge.scratch import materialize

# A bin's id is that of its first item. If the bin is promoted, that item's row holds its total length as ``residual``.
_PLACEMENT_SCHEMA = "group bigint, item bigint, ticket bigint, bin bigint, offset bigint, residual bigint"


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item in order to the fullest bin it fits. Return its bin id (the bin's first item) and offset."""
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bin_ids, offsets = [], []
    for item, length in enumerate(lengths):
        bin_id, free_size = item, capacity
        if (index := bisect_left(free_sizes, length)) < len(free_sizes):
            free_size = free_sizes[index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[index]
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_size)
    return bin_ids, offsets


def _pack_groups(
    items: DataFrame, capacity: int, fill_threshold: float, max_residuals: int
) -> DataFrame:
    """Pack each group and mark up to ``max_residuals`` of its emptiest underfull bins for promotion."""

    def pack_group(group: pa.Table) -> pa.Table:
        release_memory()
        group = group.sort_by(
            [("length", "descending"), ("ticket", "ascending"), ("item", "ascending")]
        )
        lengths = group["length"].to_numpy()
        bin_ids, offsets = map(np.array, pack_best_fit(lengths.tolist(), capacity))
        bin_lengths = np.bincount(bin_ids, lengths, len(group)).astype(np.int64)
        underfull = np.flatnonzero(
            (bin_ids == np.arange(len(group)))
            & (bin_lengths < fill_threshold * capacity)
        )
        null_mask = np.ones(len(group), bool)
        null_mask[
            underfull[np.argsort(bin_lengths[underfull], kind="stable")[:max_residuals]]
        ] = False
        placements = {
            "bin": group["item"].take(bin_ids),
            "offset": offsets,
            "residual": pa.array(bin_lengths, mask=null_mask),
        }
        return pa.table(
            {name: group[name] for name in ("group", "item", "ticket")} | placements
        )

    return materialize(
        items.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )


def pack_sequences(
    items: DataFrame,
    capacity: int,
    keys: Sequence[str],
    *,
    length_column: str = "length",
    fill_threshold: float = 0.98,
    group_size: int = 1 << 15,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each item a ``sequence_id`` and an ``offset``. Items in a sequence are contiguous from offset 0.

    Items are partitioned into groups of about ``group_size`` by a hash of ``keys``. The hash also breaks ties, so the
    same items share a sequence in every run. ``fan_in`` groups share a parent. Each group promotes at most
    ``group_size // fan_in`` bins, emptiest first; its other bins are final. Best fit leaves at most one bin half empty,
    so this cap barely affects packing efficiency, and no task holds more than one group at a time.

    - A length that is null, negative or over the capacity raises an error. Null keys are allowed.
    - Duplicate rows are packed separately. Empty input returns an empty result.
    - All input columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    if fan_in < 2:
        raise ValueError("A parent needs at least two groups.")
    length = column(length_column).cast("long")
    length_error = F.raise_error(f"Every item needs a length from 0 to {capacity}.")
    # Materialize so that item ids stay stable when a downstream task is retried.
    indexed_df = materialize(
        items.select(
            F.struct(*map(column, items.columns)).alias("row"),
            F.monotonically_increasing_id().alias("item"),
            F.xxhash64(*map(column, keys)).alias("ticket"),
            F.when(length.between(0, capacity), length)
            .otherwise(length_error)
            .alias("length"),
        )
    )
    num_groups = indexed_df.count() // group_size + 1
    level_df = indexed_df.select(
        F.pmod("ticket", F.lit(num_groups)).alias("group"), "item", "ticket", "length"
    )
    levels = [_pack_groups(level_df, capacity, fill_threshold, group_size // fan_in)]
    while num_groups > 1:
        num_groups = (num_groups - 1) // fan_in + 1
        residuals_df = levels[-1].filter("residual IS NOT NULL")
        level_df = residuals_df.selectExpr(
            f"group DIV {fan_in} AS group", "item", "ticket", "residual AS length"
        )
        levels.append(
            _pack_groups(level_df, capacity, fill_threshold, group_size // fan_in)
        )

    placements_df = levels.pop().select("item", "bin", "offset")
    for level_df in reversed(levels):
        parent_placements_df = placements_df.toDF("bin", "outer_bin", "shift")
        placements_df = level_df.join(parent_placements_df, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return with_result_columns(
        indexed_df.join(placements_df, "item"),
        sequence_id=F.col("bin"),
        offset=F.col("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token ``ids`` and the start ``offsets`` of its pieces."""
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped_df.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )
