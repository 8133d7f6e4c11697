"""Byte-level BPE using the ranks of a ``.tiktoken`` file, implemented as DuckDB SQL that runs in each partition."""

from base64 import b64decode
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from mailgauge.llm.arrays import (
    lengths_to_offsets,
    byte_lengths,
    flatten_bytes,
    portions,
    iter_text_chunks,
)
from mailgauge.llm.frames import documents, with_result_columns
from mailgauge.llm.token_ids import (
    ID_LIST_TYPE,
    WordCache,
    cache_per_worker,
    pack_token_ids,
    unpack_token_ids,
)
from mailgauge.llm.word_splitting import SPLIT_PATTERN, find_pattern_matches

# Two tokens can merge if their concatenated bytes form a token. The pair key packs both ids into one integer.
VOCABULARY_AND_MERGES = """
CREATE TABLE vocabulary AS SELECT token, hex(bytes) AS hex FROM ranks;
CREATE TABLE merges AS
SELECT front.token * 4294967296 + back.token AS pair, whole.token AS merged
FROM (SELECT *, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) whole
JOIN vocabulary front ON front.hex = left(whole.hex, cut)
JOIN vocabulary back ON back.hex = substr(whole.hex, cut + 1)
"""

# Each row holds one token of a word and the next token. Each iteration replaces the lowest-ranked pair in every word
# with its merged token, taking the leftmost pair on ties. A word is done when it has no mergeable pair left.
MERGE_UNTIL_FIXPOINT = """
WITH RECURSIVE tokens(word, position, token, following, done) AS (
    SELECT word, position, token, following, false FROM word_bytes
    UNION ALL
    SELECT word,
           CASE WHEN position > spot THEN position - 1 ELSE position END,
           CASE WHEN position = spot + 1 THEN merged ELSE token END,
           CASE WHEN position = spot - 1 THEN merged ELSE following END,
           spot IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word, (choice >> 32)::INTEGER AS merged, (choice & 4294967295)::INTEGER AS spot
        FROM (
            SELECT word, min(merged * 4294967296 + position) AS choice
            FROM tokens JOIN merges ON pair = token * 4294967296 + following
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT done AND position IS DISTINCT FROM spot
)
SELECT word, token FROM tokens WHERE done ORDER BY word, position
"""

# A token may contain a partial character, so token bytes are concatenated as hex strings.
CONCATENATE_IN_ORDER = """
SELECT text, unhex(string_agg(hex, '' ORDER BY position)) AS bytes
FROM text_tokens JOIN vocabulary USING (token)
GROUP BY text
"""

_SLICE_BYTES = 64
_BOUNDARY_TOKENS = 3
_ROWS_PER_QUERY = 1 << 18


class BytePairCodec:
    """BPE codec backed by vocabulary and merge tables in an in-process database. A token's id is its rank."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, filter(None, rank_file.splitlines()))
        self.ranks = {b64decode(token): int(rank) for token, rank in lines}
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.tokens, self.ids = pa.array(self.ranks, pa.binary()), np.fromiter(
            self.ranks.values(), np.int32
        )
        self.byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.database = duckdb.connect(config={"threads": 1})
        self.database.register(
            "ranks", pa.table({"token": self.ids, "bytes": self.tokens})
        )
        self.database.execute(VOCABULARY_AND_MERGES)

    def _query(self, statement: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self.database.register(name, table)
        return self.database.sql(statement).to_arrow_table()

    def merge(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges to each word and return the resulting token ids."""
        results = [pa.array([], ID_LIST_TYPE)]
        for chunk in portions(byte_lengths(words), _ROWS_PER_QUERY):
            data, offsets = flatten_bytes(words[chunk])
            word_idx = np.repeat(
                np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
            )
            token_ids = self.byte_ids[data]
            columns = {
                "word": word_idx,
                "position": (np.arange(len(data)) - offsets[word_idx]).astype(np.int32),
                "token": token_ids,
                "following": pa.array(
                    np.roll(token_ids, -1), mask=np.diff(word_idx, append=-1) != 0
                ),
            }
            merged = self._query(MERGE_UNTIL_FIXPOINT, word_bytes=pa.table(columns))
            sizes = np.bincount(merged["word"].to_numpy(), minlength=len(offsets) - 1)
            results.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes),
                    merged["token"].to_numpy().astype(np.uint32),
                )
            )
        return pa.concat_arrays(results)

    def merge_long(self, words: list[bytes]) -> pa.Array:
        """Apply BPE merges to long words in slices, because ``merge`` is quadratic in word length.

        A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair. Two encoded
        slices can therefore be joined by re-encoding a boundary window wide enough that its outer tokens do not change.
        """
        cache: dict[bytes, list[int]] = {}

        def encode_cached(pieces: list[bytes]) -> list[list[int]]:
            missing = list(set(pieces).difference(cache))
            cache.update(
                zip(
                    missing,
                    (
                        self.merge(pa.array(missing, pa.binary())).to_pylist()
                        if missing
                        else []
                    ),
                )
            )
            return [cache[piece] for piece in pieces]

        def to_bytes(ids: list[int]) -> bytes:
            return b"".join(map(self.bytes_of.get, ids))

        def join_slices(slices: list[list[int]]) -> list[int]:
            ids = list(slices[0])
            for next_ids in slices[1:]:
                width = _BOUNDARY_TOKENS
                while True:
                    boundary = ids[-width:] + next_ids[:width]
                    (reencoded,) = encode_cached([to_bytes(boundary)])
                    left_stable = width >= len(ids) or reencoded[0] == boundary[0]
                    if left_stable and (
                        width >= len(next_ids) or reencoded[-1] == boundary[-1]
                    ):
                        break
                    width *= 2
                ids[-width:] = reencoded + next_ids[width:]
            return ids

        word_slices = [
            [word[i : i + _SLICE_BYTES] for i in range(0, len(word), _SLICE_BYTES)]
            for word in words
        ]
        # Warm the cache with two batched queries, which cover nearly every lookup in join_slices.
        encode_cached(list(chain.from_iterable(word_slices)))
        slice_pairs = chain.from_iterable(
            pairwise(encode_cached(slices)) for slices in word_slices
        )
        encode_cached(
            [
                to_bytes(left[-_BOUNDARY_TOKENS:] + right[:_BOUNDARY_TOKENS])
                for left, right in slice_pairs
            ]
        )
        return pa.array(
            [join_slices(encode_cached(slices)) for slices in word_slices], ID_LIST_TYPE
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. A word in the vocabulary is a single token, even if no merges produce it."""
        vocab_idx = pc.index_in(words, self.tokens).fill_null(-1).to_numpy()
        is_long = byte_lengths(words) > _SLICE_BYTES
        known, short, long = map(
            np.flatnonzero,
            [vocab_idx >= 0, (vocab_idx < 0) & ~is_long, (vocab_idx < 0) & is_long],
        )
        known_ids = pa.ListArray.from_arrays(
            np.arange(len(known) + 1), self.ids[vocab_idx[known]].astype(np.uint32)
        )
        id_lists = pa.concat_arrays(
            [
                known_ids,
                self.merge(words.take(short)),
                self.merge_long(words.take(long).to_pylist()),
            ]
        )
        return id_lists.take(np.argsort(np.concatenate([known, short, long])))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the token ids between each pair of consecutive offsets to bytes."""
        if not np.isin(ids, self.ids).all():
            raise ValueError(
                f"Token id {np.setdiff1d(ids, self.ids)[0]} is not in the vocabulary."
            )
        sizes = np.diff(offsets)
        results = [pa.array([], pa.binary())]
        for chunk in portions(sizes, _ROWS_PER_QUERY):
            text_idx = np.arange(chunk.start, chunk.stop, dtype=np.int32)
            token_ids = ids[offsets[chunk.start] : offsets[chunk.stop]].astype(np.int32)
            positions = np.arange(len(token_ids), dtype=np.int32)
            columns = {
                "text": text_idx.repeat(sizes[chunk]),
                "position": positions,
                "token": token_ids,
            }
            decoded = self._query(CONCATENATE_IN_ORDER, text_tokens=pa.table(columns))
            results.append(
                decoded["bytes"]
                .take(pc.index_in(text_idx, decoded["text"]))
                .fill_null(b"")
                .combine_chunks()
            )
        return pa.concat_arrays(results)


def _convert_in_batches(
    df: DataFrame, source: Column, convert: Callable[[pa.Array], pa.Array], name: str
) -> DataFrame:
    """Convert ``source`` to a binary column in chunks of a few megabytes and return it with the passthrough columns."""

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch[1]):
                yield pa.record_batch(
                    {"row": batch[0][chunk], name: convert(batch[1][chunk])}
                )

    schema = StructType([df.schema["row"], StructField(name, BinaryType())])
    return with_result_columns(
        df.select("row", source).mapInArrow(convert_batches, schema), name
    )


def encode_texts(
    frame: DataFrame,
    rank_file: Path | str,
    pattern: str = SPLIT_PATTERN,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tokenise texts by encoding each match of the pattern separately, without special tokens.

    Returns one row per input row with its id, the ``carry`` columns and the packed ``ids``. Requires no shuffle.
    Letter and digit classes follow Unicode 16, as in tiktoken.

    - Null or empty text produces no token ids. Invalid UTF-8 bytes become the replacement character.
    - Texts and words of any length are encoded without truncation.
    - Duplicate rows and rows with duplicate or null ids are each encoded.
    - Empty input returns an empty result. Other columns are ignored, regardless of their names.
    """
    get_cache = cache_per_worker(
        frame.sparkSession,
        lambda ranks: WordCache(BytePairCodec(ranks).encode),
        rank_file,
    )

    def encode(texts: pa.Array) -> pa.Array:
        words = find_pattern_matches(texts, pattern)
        return pack_token_ids(
            *get_cache().ids_of(
                words.flatten().cast(pa.binary()), words.offsets.to_numpy()
            )
        )

    docs_df = documents(frame, id_column, text_column, carry)
    return _convert_in_batches(
        docs_df, F.make_valid_utf8(F.col("text").cast("string")), encode, "ids"
    )


def decode_ids(
    frame: DataFrame,
    rank_file: Path | str,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Decode packed token ids, returning each row's id, the ``carry`` columns and the ``decoded`` bytes.

    Null or empty ids decode to empty bytes, and out-of-vocabulary ids raise. Otherwise behaves like ``encode_texts``.
    """
    get_codec = cache_per_worker(frame.sparkSession, BytePairCodec, rank_file)
    docs_df = documents(frame, id_column, ids_column, carry)
    return _convert_in_batches(
        docs_df,
        F.col("text"),
        lambda ids: get_codec().decode(*unpack_token_ids(ids)),
        "decoded",
    )
