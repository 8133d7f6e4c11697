"""Suffix array deduplication: remove byte strings that also occur earlier in the corpus.

A suffix array over the whole corpus does not fit in one task, so the suffixes are partitioned by content. Every
*window*, a string of the minimum length, has an *anchor* (minimizer): its substring of a third of that length with
the smallest hash. Equal windows have equal anchors. Consecutive windows with the same anchor form a *fragment*.

1. Count anchors across the corpus. A fragment whose anchor occurs only once contains no duplicates.
2. Group the remaining fragments by anchor, keeping only the earliest of identical fragments.
3. Build a suffix array per group. Equal windows are adjacent in it, and all but the earliest are duplicates.

Frequent anchors are salted into several groups to keep every suffix array small. The windows that remain in those
groups go through a second pass with the whole window as the anchor, which puts equal windows in the same group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgauge.llm.arrays import (
    lengths_to_offsets,
    iter_byte_slices,
    spans_to_mask,
    flatten_bytes,
    merge_spans,
    find_segment_indices,
    portions,
    rolling_hashes,
    find_runs,
    mix_hashes,
    group_spans_by_segment,
    remove_spans,
)
from mailgauge.llm.frames import documents, with_result_columns
from mailgauge.llm.shards import (
    SHARD_BYTES,
    SPANS_TYPE,
    Shards,
    get_documents_with_ids,
    sort_documents,
    pack_records,
    packet_schema,
    apply_per_shard,
    unpack_records,
    unpack_to_numpy,
)
from mailgauge.llm.suffix_sorting import build_suffix_arrays
from mailgauge.llm.tally import (
    COUNT_SCHEMA,
    aggregate_counts,
    pack_local_counts,
    totals_of,
)

# A segment is a slice of a text, with its document's id and shard ("home") and its offset in that shard ("place").
_SEGMENT_COLUMNS = {"id": "bigint", "home": "int", "place": "int", "text": "binary"}
_FRAGMENT_SCHEMA = packet_schema(
    **_SEGMENT_COLUMNS, grouped="int", split="boolean", start="int", end="int"
)
_PASS_RESULT_SCHEMA = packet_schema(**_SEGMENT_COLUMNS, start="int", end="int")
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 19


def _find_anchor_runs(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor hash of each run of windows sharing an anchor. Ties go to the leftmost hash."""
    hashes = rolling_hashes(data, anchor_length)
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = length - anchor_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    run_starts, _ = find_runs(minimizers)
    return run_starts, hashes[minimizers[run_starts] & 0xFFFFFFFF]


def _is_first_occurrence(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask marking the first occurrence of each distinct byte slice."""
    seen: dict[bytes, int] = {}
    first_indices = map(
        seen.setdefault, iter_byte_slices(data, starts, ends), range(len(starts))
    )
    return np.fromiter(first_indices, np.int64, len(starts)) == np.arange(len(starts))


def _find_first_windows(
    data: np.ndarray, group_offsets: np.ndarray, is_window: np.ndarray, length: int
) -> np.ndarray:
    """Return the first position of every distinct window in each string delimited by ``group_offsets``."""
    order = build_suffix_arrays(data, group_offsets)
    order = order[is_window[order]]
    windows = sliding_window_view(data, length)[order].view(f"S{length}").ravel()
    run_starts, _ = find_runs(find_segment_indices(group_offsets, order), windows)
    return np.minimum.reduceat(order, run_starts)


class _TextSegments:
    """A table of segments flattened into one byte array, whose positions can be mapped back to the corpus."""

    def __init__(self, table: pa.Table):
        self.table = table
        self.data, self.bounds = flatten_bytes(table["text"])

    def _trace(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        segment_indices = find_segment_indices(self.bounds, starts)
        ids, source_shards, positions = (
            self.table[name].to_numpy()[segment_indices]
            for name in ("id", "home", "place")
        )
        return ids, source_shards, positions + starts - self.bounds[segment_indices]

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> dict:
        """Extract the spans as new segments and return their columns."""
        texts = pa.array(iter_byte_slices(self.data, starts, ends), pa.binary())
        return dict(zip(_SEGMENT_COLUMNS, [*self._trace(starts), texts]))

    def removal(self, sender: int, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Build packets of the spans to remove, addressed to their documents' shards."""
        starts, ends = merge_spans(starts, ends, self.bounds)
        _, source_shards, positions = self._trace(starts)
        return pack_records(
            sender, source_shards, start=positions, end=positions + ends - starts
        )


@dataclass(frozen=True)
class _DedupPass:
    """One count, group and compare pass over the documents, or over the segments an earlier pass left unresolved."""

    length: int
    anchor: int
    group_size: int
    shards: int
    reads_documents: bool

    def stretches(self, shard: int, rows: pa.Table) -> _TextSegments:
        if not self.reads_documents:
            return _TextSegments(
                unpack_records(rows, *_SEGMENT_COLUMNS).sort_by(
                    [("id", "ascending"), ("place", "ascending")]
                )
            )
        docs = get_documents_with_ids(rows)
        source_shards = np.full(len(docs), shard)
        positions = flatten_bytes(docs["text"])[1][:-1]
        return _TextSegments(
            pa.table(
                [docs["id"], source_shards, positions, docs["text"]],
                names=list(_SEGMENT_COLUMNS),
            )
        )

    def fragments(
        self, segments: _TextSegments
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor hash of each fragment. Every window belongs to exactly one fragment."""
        data, offsets = segments.data, segments.bounds
        run_starts, anchors = [], []
        for batch_start in range(0, len(data) + 1, _HASH_BATCH_SIZE):
            batch = data[batch_start : batch_start + _HASH_BATCH_SIZE + self.length - 1]
            batch_run_starts, batch_anchors = _find_anchor_runs(
                batch, self.length, self.anchor
            )
            run_starts.append(batch_run_starts + batch_start)
            anchors.append(batch_anchors)
        run_starts = np.concatenate(run_starts)
        anchors = np.concatenate(anchors)

        limits = np.maximum(offsets[:-1], offsets[1:] - self.length + 1)
        split_points = np.sort(np.concatenate([run_starts, offsets, limits]))
        starts, ends = split_points[:-1], split_points[1:]
        is_valid = (starts < ends) & (
            starts < np.append(limits, 0)[find_segment_indices(offsets, starts)]
        )
        return (
            starts[is_valid],
            ends[is_valid] + self.length - 1,
            mix_hashes(anchors[find_segment_indices(run_starts, starts[is_valid])]),
        )

    def count_anchors(self, shard: int, rows: pa.Table) -> list[pa.Table]:
        return [
            pack_local_counts(
                shard, self.shards, self.fragments(self.stretches(shard, rows))[2]
            )
        ]

    def group_fragments(
        self, shard: int, rows: pa.Table, global_counts: pa.Table
    ) -> list[pa.Table]:
        segments = self.stretches(shard, rows)
        starts, ends, anchors = self.fragments(segments)
        totals = totals_of(anchors, self.shards, global_counts)
        candidates = np.flatnonzero(totals)
        is_first = _is_first_occurrence(
            segments.data, starts[candidates], ends[candidates]
        )
        distinct = candidates[is_first]
        duplicates = candidates[~is_first]

        columns = segments.parts(starts[distinct], ends[distinct])
        n_salts = (totals[distinct] - 1) // self.group_size + 1
        content_hashes = np.fromiter(
            map(crc32, columns["text"].to_numpy(zero_copy_only=False)),
            np.int64,
            len(distinct),
        )
        group_keys = mix_hashes(
            anchors[distinct] + (content_hashes % n_salts).astype(np.uint64)
        ).view(np.int64)
        return [
            pack_records(
                shard,
                (group_keys >> 32) % self.shards,
                **columns,
                grouped=group_keys.astype(np.int32),
                split=n_salts > 1,
            ),
            segments.removal(shard, starts[duplicates], ends[duplicates]),
        ]

    def compare(self, shard: int, packets: pa.Table) -> list[pa.Table]:
        table = unpack_records(packets, *_SEGMENT_COLUMNS, "grouped", "split")
        fragments = _TextSegments(
            table.sort_by([(name, "ascending") for name in ("grouped", "id", "place")])
        )
        starts = fragments.bounds[:-1]
        ends = fragments.bounds[1:]
        is_window = spans_to_mask(starts, ends - self.length + 1, len(fragments.data))
        is_earliest = self.earliest(fragments, is_window)
        is_unresolved = is_earliest & np.repeat(
            fragments.table["split"].to_numpy(), ends - starts
        )
        results = [
            packets.select(["shard", "sender", "start", "end"]).drop_null(),
            fragments.removal(shard, *self.spans_of(is_window & ~is_earliest)),
        ]
        if self.anchor < self.length:
            results.append(
                pack_records(
                    shard, shard, **fragments.parts(*self.spans_of(is_unresolved))
                )
            )
        return results

    def earliest(self, fragments: _TextSegments, is_window: np.ndarray) -> np.ndarray:
        """Return a mask of the positions that start the first occurrence of a window within its group."""
        sizes = np.diff(fragments.bounds)
        is_first = _is_first_occurrence(
            fragments.data, fragments.bounds[:-1], fragments.bounds[1:]
        )
        group_starts, fragment_counts = find_runs(
            fragments.table["grouped"].to_numpy()[is_first]
        )
        # The windows of one fragment have their anchor at different offsets, so they are all distinct.
        needs_sort = is_first.copy()
        needs_sort[is_first] = np.repeat(fragment_counts > 1, fragment_counts)
        is_earliest = is_window & np.repeat(is_first & ~needs_sort, sizes)

        sort_mask = np.repeat(needs_sort, sizes)
        data = fragments.data[sort_mask]
        is_window = is_window[sort_mask]
        group_sizes = np.add.reduceat(sizes[is_first], group_starts)[
            fragment_counts > 1
        ]
        group_offsets = lengths_to_offsets(group_sizes)
        is_first_window = np.zeros(len(data), bool)
        for batch in portions(group_sizes, _SORT_BATCH_SIZE):
            byte_range = slice(group_offsets[batch.start], group_offsets[batch.stop])
            batch_offsets = lengths_to_offsets(group_sizes[batch])
            is_first_window[byte_range][
                _find_first_windows(
                    data[byte_range], batch_offsets, is_window[byte_range], self.length
                )
            ] = True
        is_earliest[sort_mask] = is_first_window
        return is_earliest

    def spans_of(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte span covered by each run of windows selected by ``mask``."""
        run_starts, lengths = find_runs(mask)
        run_starts, lengths = run_starts[mask[run_starts]], lengths[mask[run_starts]]
        return run_starts, run_starts + lengths + self.length - 1


def _run_dedup_pass(dedup_pass: _DedupPass, df: DataFrame) -> DataFrame:
    totals_df = aggregate_counts(
        apply_per_shard(dedup_pass.count_anchors, COUNT_SCHEMA, df)
    )
    return apply_per_shard(
        dedup_pass.compare,
        _PASS_RESULT_SCHEMA,
        apply_per_shard(dedup_pass.group_fragments, _FRAGMENT_SCHEMA, df, totals_df),
    )


def _remove_duplicate_spans(
    shard: int, docs: pa.Table, findings: pa.Table
) -> list[pa.Table]:
    docs = sort_documents(docs)
    data, offsets = flatten_bytes(docs["text"])
    starts, ends = merge_spans(*unpack_to_numpy(findings, "start", "end"), offsets)
    result = {
        "row": docs["row"],
        "n_bytes": np.diff(offsets),
        "spans": group_spans_by_segment(starts, ends, offsets),
        "kept_bytes": remove_spans(data, offsets, starts, ends),
    }
    return [pa.table(result)]


def remove_repeated_bytes(
    frame: DataFrame,
    length: int = 100,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
    group_size: int = 32,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every string of ``length`` UTF-8 bytes that also starts earlier in the input.

    Earlier means in a document with a smaller integer id, or at a lower offset in the same document. Matches may
    overlap but never cross document boundaries. The result has one row per input row, with its id, the ``carry``
    columns, ``n_bytes``, ``spans`` (the maximal removed runs, as zero-based ``start`` and ``end``), ``kept_bytes``
    and ``n_removed``. A span may split a multi-byte character, so ``kept_bytes`` is binary. ``group_size``, the
    target number of fragments per suffix array, does not affect the result.

    - A null text is treated as empty. A text shorter than ``length`` is unchanged.
    - Very long texts are not split. A task needs roughly twenty times the shard size in memory.
    - Rows that share an id are ordered by text. Among duplicate rows, one is treated as the earliest.
    - A row with a null id is unchanged and causes no removals from other rows.
    - Empty input produces an empty result. Other columns are ignored, regardless of their names.
    """
    if length < 2:
        raise ValueError("A repeat has at least two bytes.")
    corpus = Shards.of(documents(frame, id_column, text_column, carry), shard_bytes)
    anchor_pass = _DedupPass(
        length,
        max(1, (length - 2) // 3),
        group_size,
        corpus.count,
        reads_documents=True,
    )
    window_pass = _DedupPass(
        length, length, group_size, corpus.count, reads_documents=False
    )

    # Shuffle the first-pass results once for both the second pass and the final span removal.
    first_pass_df = _run_dedup_pass(anchor_pass, corpus.rows).repartition("shard")
    findings_df = first_pass_df.union(_run_dedup_pass(window_pass, first_pass_df))
    schema = corpus.result_schema(
        f"n_bytes bigint, spans {SPANS_TYPE}, kept_bytes binary"
    )
    deduplicated_df = apply_per_shard(
        _remove_duplicate_spans, schema, corpus.rows, findings_df
    )
    return with_result_columns(
        deduplicated_df,
        "n_bytes",
        "spans",
        "kept_bytes",
        n_removed=F.expr("n_bytes - octet_length(kept_bytes)"),
    )
