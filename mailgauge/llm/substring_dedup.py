"""Substring deduplication: remove passages that also occur in an earlier document, using fixed-block anchors.

Every document is split into blocks of half a window, so each window contains one complete block of its document. Any
copy of that window must contain the same block, regardless of alignment.

1. *Index and probe.* Index the blocks, then probe the index with every block-length word n-gram of every document.
2. *Pair.* Pair each hit with one earlier occurrence. A block that occurs twice has only one possible pair. A more
   frequent block is expanded to its enclosing windows, and each is paired with its previous occurrence. A passage in
   a million documents therefore yields a chain of a million pairs, which avoids skew toward a single document.
3. *Extend.* Merge adjacent hits with the same source, fetch the surrounding words from that source, and extend the
   hits in both directions for as long as the words match exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgauge.llm.arrays import (
    Words,
    iter_byte_slices,
    flatten_bytes,
    is_run_start,
    merge_spans,
    find_segment_indices,
    portions,
    concat_ranges,
    rolling_hashes,
    find_runs,
    mix_hashes,
    group_spans_by_segment,
    split_words,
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
    get_senders,
    unpack_records,
    unpack_to_numpy,
)
from mailgauge.llm.tally import (
    COUNT_SCHEMA,
    aggregate_counts,
    pack_local_counts,
    totals_of,
)

# A local repeat ("echo") is a window equal to an earlier one ("original") in the same shard. Only the original is
# paired. Local repeats are forwarded between stages within their shard until the original's result is known.
_LOCAL_REPEAT_COLUMNS = {"echo": "int", "original": "int", "length": "int"}
_HIT_SCHEMA = packet_schema(
    key="bigint", id="bigint", place="int", **_LOCAL_REPEAT_COLUMNS
)
_PAIR_SCHEMA = packet_schema(
    place="int", hit_shard="int", hit_place="int", **_LOCAL_REPEAT_COLUMNS
)
_PASSAGE_SCHEMA = packet_schema(place="int", text="binary", **_LOCAL_REPEAT_COLUMNS)


def _encode_and_hash_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's dictionary code (collision-free within the shard) and hash (consistent across shards)."""
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return (
        codes,
        np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
            codes
        ],
    )


def _forward_local_repeats(packets: pa.Table) -> pa.Table:
    return packets.select(["shard", "sender", *_LOCAL_REPEAT_COLUMNS]).drop_null()


@dataclass(frozen=True)
class _SubstringSearch:
    window: int
    shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend past either side of a block."""
        return self.window - self.block

    def probes(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position and key of every block-length n-gram, and whether it is block-aligned in its document."""
        sizes = np.diff(words.bounds)
        counts = np.where(sizes >= self.window, sizes - self.block + 1, 0)
        positions = concat_ranges(words.bounds[:-1], counts)
        is_aligned = (
            positions - np.repeat(words.bounds[:-1], counts)
        ) % self.block == 0
        return (
            positions,
            mix_hashes(rolling_hashes(hashes, self.block)[positions]),
            is_aligned,
        )

    def index_and_probe(self, shard: int, docs: pa.Table) -> list[pa.Table]:
        words = split_words(get_documents_with_ids(docs)["text"])
        _, keys, is_aligned = self.probes(words, _encode_and_hash_words(words)[1])
        return [pack_local_counts(shard, self.shards, keys, indexed=is_aligned)]

    def report_hits(
        self, shard: int, docs: pa.Table, global_counts: pa.Table
    ) -> list[pa.Table]:
        docs = get_documents_with_ids(docs)
        words = split_words(docs["text"])
        codes, hashes = _encode_and_hash_words(words)
        positions, keys, _ = self.probes(words, hashes)
        totals = totals_of(keys, self.shards, global_counts)

        windows = self.windows_around(positions[totals > 2], words.bounds)
        window_keys = mix_hashes(rolling_hashes(hashes, self.window)[windows])
        _, first_indices, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        originals = windows[first_indices][inverse]
        is_local_repeat = windows != originals
        for offset in range(self.window):
            is_local_repeat &= codes[windows + offset] == codes[originals + offset]
        local_repeats = windows[is_local_repeat]
        originals = originals[is_local_repeat]
        run_starts, lengths = find_runs(
            local_repeats - originals, local_repeats - np.arange(len(local_repeats))
        )

        positions = np.concatenate([positions[totals == 2], windows[~is_local_repeat]])
        keys = np.concatenate([keys[totals == 2], window_keys[~is_local_repeat]]).view(
            np.int64
        )
        ids = docs["id"].to_numpy()[find_segment_indices(words.bounds, positions)]
        return [
            pack_records(shard, keys % self.shards, key=keys, id=ids, place=positions),
            pack_records(
                shard,
                shard,
                echo=local_repeats[run_starts],
                original=originals[run_starts],
                length=lengths,
            ),
        ]

    def surroundings(
        self, positions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the span covering all windows that contain the block at each position."""
        doc_indices = find_segment_indices(offsets, positions)
        return np.maximum(positions - self.reach, offsets[doc_indices]), np.minimum(
            positions + self.window, offsets[doc_indices + 1]
        )

    def windows_around(self, positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts, ends = self.surroundings(positions, offsets)
        starts, ends = merge_spans(starts, ends - self.window + 1, offsets)
        return concat_ranges(starts, ends - starts)

    def pair(self, shard: int, hits: pa.Table) -> list[pa.Table]:
        keys, ids, positions = unpack_to_numpy(hits, "key", "id", "place")
        senders = get_senders(hits, "key")
        order = np.lexsort([positions, ids, keys])
        earlier, later = order[:-1], order[1:]
        is_pair = (keys[earlier] == keys[later]) & (ids[earlier] < ids[later])
        earlier, later = earlier[is_pair], later[is_pair]
        pairs = pack_records(
            shard,
            senders[earlier],
            place=positions[earlier],
            hit_shard=senders[later],
            hit_place=positions[later],
        )
        return [pairs, _forward_local_repeats(hits)]

    def quote(self, shard: int, docs: pa.Table, pairs: pa.Table) -> list[pa.Table]:
        """Send the source passage around each run of hits to the shard that contains those hits."""
        texts = get_documents_with_ids(docs)["text"]
        words = split_words(texts)
        positions, target_shards, hit_positions = unpack_to_numpy(
            pairs, "place", "hit_shard", "hit_place"
        )
        order = np.lexsort([positions, hit_positions - positions, target_shards])
        positions, target_shards, shifts = (
            positions[order],
            target_shards[order],
            (hit_positions - positions)[order],
        )
        starts, ends = self.surroundings(positions, words.bounds)
        is_start = is_run_start(target_shards, shifts)
        is_start[1:] |= starts[1:] >= ends[:-1]
        starts = starts[is_start]
        ends = ends[np.roll(is_start, -1)]
        passages = pa.array(
            iter_byte_slices(
                flatten_bytes(texts)[0], words.starts[starts], words.ends[ends - 1]
            ),
            pa.binary(),
        )
        return [
            pack_records(
                shard,
                target_shards[is_start],
                place=starts + shifts[is_start],
                text=passages,
            ),
            _forward_local_repeats(pairs),
        ]

    def extend(
        self, words: Words, doc_indices: np.ndarray, passages: pa.Table
    ) -> np.ndarray:
        """Return the window starts within the maximal exact matches between the passages and the local words."""
        passage_words = split_words(passages["text"])
        sizes = np.diff(passage_words.bounds)
        positions = concat_ranges(passages["place"].to_numpy(), sizes)
        clipped = positions.clip(0, len(doc_indices) - 1)
        is_match = (positions == clipped) & pc.equal(
            passage_words.values, words.values.take(clipped)
        ).to_numpy(zero_copy_only=False)
        run_starts, lengths = find_runs(
            is_match, doc_indices[clipped], np.repeat(np.arange(len(sizes)), sizes)
        )
        is_duplicate = is_match[run_starts] & (lengths >= self.window)
        return concat_ranges(
            positions[run_starts[is_duplicate]], lengths[is_duplicate] - self.window + 1
        )

    def cut(self, shard: int, docs: pa.Table, packets: pa.Table) -> list[pa.Table]:
        docs = sort_documents(docs)
        words = split_words(docs["text"])
        doc_indices = np.repeat(np.arange(len(docs)), np.diff(words.bounds))
        is_duplicate = np.zeros(len(doc_indices), bool)
        passages = unpack_records(packets, "place", "text")
        for batch in portions(
            pc.binary_length(passages["text"]).to_numpy(), SHARD_BYTES
        ):
            is_duplicate[self.extend(words, doc_indices, passages[batch])] = True

        local_repeats, originals, lengths = unpack_to_numpy(
            packets, *_LOCAL_REPEAT_COLUMNS
        )
        local_repeats = concat_ranges(local_repeats, lengths)
        originals = concat_ranges(originals, lengths)
        ids = docs["id"].drop_null().to_numpy()
        is_duplicate[local_repeats] |= is_duplicate[originals] | (
            ids[doc_indices[originals]] < ids[doc_indices[local_repeats]]
        )

        windows = np.flatnonzero(is_duplicate)
        starts, ends = merge_spans(windows, windows + self.window, words.bounds)
        data, offsets = flatten_bytes(docs["text"])
        byte_ends = np.minimum(
            np.append(words.starts, len(data))[ends], offsets[doc_indices[starts] + 1]
        )
        deduplicated = remove_spans(data, offsets, words.starts[starts], byte_ends)
        result = {
            "row": docs["row"],
            "text": pc.if_else(docs["text"].is_valid(), deduplicated, None),
            "n_words": np.diff(words.bounds),
            "spans": group_spans_by_segment(starts, ends, words.bounds),
        }
        return [pa.table(result)]


def remove_repeated_passages(
    frame: DataFrame,
    window: int = 13,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every run of ``window`` or more words that also occurs in a document with a smaller integer id.

    Words are split on ASCII whitespace and compared without normalisation, always against the original input. The
    result has one row per input row, with its id, the ``carry`` columns, ``n_words``, ``spans`` (the removed words,
    as zero-based ``start`` and ``end``), ``n_removed`` and ``kept_text``. Whitespace following a removed word is
    removed too; all other bytes are preserved.

    - A null text has no words and stays null. An empty text, or one shorter than a window, is unchanged.
    - Very long texts are not split. A task needs roughly twenty times the shard size in memory.
    - Rows that share an id, including duplicate rows, are each processed but never deduplicated against each other.
    - A row with a null id is unchanged and causes no removals from other rows.
    - Empty input produces an empty result. Other columns are ignored, regardless of their names.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    corpus = Shards.of(documents(frame, id_column, text_column, carry), shard_bytes)
    search = _SubstringSearch(window, corpus.count)

    totals_df = aggregate_counts(
        apply_per_shard(search.index_and_probe, COUNT_SCHEMA, corpus.rows)
    )
    hits_df = apply_per_shard(search.report_hits, _HIT_SCHEMA, corpus.rows, totals_df)
    pairs_df = apply_per_shard(search.pair, _PAIR_SCHEMA, hits_df)
    passages_df = apply_per_shard(search.quote, _PASSAGE_SCHEMA, corpus.rows, pairs_df)
    schema = corpus.result_schema(f"text binary, n_words bigint, spans {SPANS_TYPE}")
    return with_result_columns(
        apply_per_shard(search.cut, schema, corpus.rows, passages_df),
        "n_words",
        "spans",
        n_removed=F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ),
        kept_text=F.col("text").cast("string"),
    )
