"""Count keys across all shards, so that each shard can identify which of its keys are duplicated.

Each shard sends every distinct key once, truncated to 31 bits, to a target shard determined by the key's high bits.
A hot key therefore costs one record per shard, and the collision probability stays constant as the corpus grows.
Collisions can only increase a count.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mailgauge.llm.arrays import find_runs
from mailgauge.llm.shards import (
    pack_records,
    packet_schema,
    apply_per_shard,
    get_senders,
    unpack_to_numpy,
)

COUNT_SCHEMA = packet_schema(key="int", count="int")
_KEY_BITS = 31
_MAX_INT32 = (1 << _KEY_BITS) - 1


def _slots(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each 64-bit key to a slot: its target shard in the high bits and the truncated key in the low bits."""
    return (
        (keys >> 32) * np.uint64(n_shards) >> 32 << _KEY_BITS | keys & _MAX_INT32
    ).view(np.int64)


def pack_local_counts(
    shard: int, n_shards: int, keys: np.ndarray, indexed: np.ndarray | bool = True
) -> pa.Table:
    """Pack a shard's key counts into packets. A count is negated if the shard probes the key without indexing it."""
    flagged_slots = np.sort(_slots(keys, n_shards) << 1 | np.logical_not(indexed))
    run_starts, counts = find_runs(flagged_slots >> 1)
    slots = flagged_slots[run_starts] >> 1
    is_probe_only = flagged_slots[run_starts] & 1
    signed_counts = np.where(is_probe_only, -counts, counts)
    return pack_records(
        shard,
        slots >> _KEY_BITS,
        key=(slots & _MAX_INT32).astype(np.int32),
        count=signed_counts.astype(np.int32),
    )


def _aggregate_shard_counts(shard: int, packets: pa.Table) -> list[pa.Table]:
    keys, counts = unpack_to_numpy(packets, "key", "count")
    order = np.argsort(keys)
    run_starts, sizes = find_runs(keys[order])
    counts = counts[order]
    totals = np.add.reduceat(np.abs(counts), run_starts, dtype=np.int64).clip(
        max=_MAX_INT32
    )
    is_hit = (totals > 1) & (np.maximum.reduceat(counts, run_starts) > 0)
    hit_indices = order[np.repeat(is_hit, sizes)]
    return [
        pack_records(
            shard,
            get_senders(packets, "key")[hit_indices],
            key=keys[hit_indices],
            count=np.repeat(totals[is_hit], sizes[is_hit]),
        )
    ]


def aggregate_counts(packets: DataFrame) -> DataFrame:
    """Send each shard the global counts of its keys that occur at least twice and are indexed by any shard."""
    return apply_per_shard(_aggregate_shard_counts, COUNT_SCHEMA, packets)


def totals_of(keys: np.ndarray, n_shards: int, global_counts: pa.Table) -> np.ndarray:
    """Look up each key's total in ``global_counts``, defaulting to 0 for missing keys."""
    truncated_keys, totals = unpack_to_numpy(global_counts, "key", "count")
    slots = (
        get_senders(global_counts, "key").astype(np.int64) << _KEY_BITS | truncated_keys
    )
    return np.append(totals, 0)[
        pc.index_in(_slots(keys, n_shards), pa.array(slots)).fill_null(-1).to_numpy()
    ]
