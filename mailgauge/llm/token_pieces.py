"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from mailgauge.llm.arrays import (
    lengths_to_offsets,
    byte_lengths,
    portions,
    concat_ranges,
    split_words,
    iter_text_chunks,
)
from mailgauge.llm.frames import documents, with_result_columns
from mailgauge.llm.token_ids import (
    ID_LIST_TYPE,
    WordCache,
    cache_per_worker,
    pack_token_ids,
)

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_ENCODE_BATCH_SIZE = 1 << 12
_MARKER = " ` "


class _Encoder:
    def __init__(self, tokenizer_json: bytes):
        # Each task has one core. Extra threads would only compete with other tasks and use more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.marker = self.tokenizer.encode(_MARKER, add_special_tokens=False).ids
        self.cache = WordCache(self.each_word)

    def each(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        results = [pa.array([], ID_LIST_TYPE)]
        for batch in portions(byte_lengths(texts), _ENCODE_BATCH_SIZE):
            strings = texts[batch].to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            results.append(
                pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
            )
        return pa.concat_arrays(results)

    def each_word(self, words: pa.Array) -> pa.Array:
        """Encode words faster than ``each`` by joining them into one text, with a separator token after each word."""
        results = [pa.array([], ID_LIST_TYPE)]
        for batch in portions(byte_lengths(words), _ENCODE_BATCH_SIZE):
            text = (
                _MARKER.encode()
                .join([*words[batch].to_numpy(zero_copy_only=False), b""])
                .decode()
            )
            ids = np.array(
                self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.uint32,
            )
            ends = np.flatnonzero(np.isin(ids, self.marker))
            if len(self.marker) == 1 and len(ends) == len(words[batch]):
                results.append(
                    pa.ListArray.from_arrays(
                        np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
                    )
                )
            else:
                results.append(self.each(words[batch]))
        return pa.concat_arrays(results)

    def flat(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if by_word:
            words = split_words(texts)
            return self.cache.ids_of(words.values, words.bounds)
        id_lists = self.each(texts)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy().astype(
            np.int64
        )


def encode_token_pieces(
    df: DataFrame,
    tokenizer_file: Path | str,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
    *,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Encode each text with a ``tokenizers`` file, append ``eos_token_id``, and split it if it exceeds ``max_tokens``.

    Each piece has its source row's id and ``carry`` columns, a zero-based ``piece`` index, ``start`` (its token
    offset in the document), ``length`` and the packed ``ids``. Set ``by_word`` for a tokenizer that splits on
    whitespace and discards it: each distinct word is then encoded only once, with the same result.

    - A null or empty text produces one piece containing only ``eos_token_id``. Texts of any length are encoded whole.
    - Duplicate rows, and rows with a shared or null id, each produce their own pieces.
    - Empty input produces an empty result. Other columns are ignored, regardless of their names.
    """
    get_encoder = cache_per_worker(df.sparkSession, _Encoder, tokenizer_file)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                ids, offsets = get_encoder().flat(batch["text"][chunk], by_word)
                token_counts = np.diff(offsets) + 1
                piece_counts = (token_counts - 1) // max_tokens + 1
                doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
                piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                lengths = np.minimum(
                    token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
                )
                pieces = {
                    "row": batch["row"][chunk].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": pack_token_ids(
                        np.insert(ids, offsets[1:], eos_token_id),
                        lengths_to_offsets(lengths),
                    ),
                }
                yield pa.record_batch(pieces)

    docs_df = documents(df, id_column, text_column, carry)
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    piece_schema = StructType.fromDDL(_PIECE_SCHEMA)
    pieces_df = docs_df.select("row", text.alias("text")).mapInArrow(
        encode_and_split, StructType([docs_df.schema["row"], *piece_schema])
    )
    return with_result_columns(pieces_df, *piece_schema.names)
