"""Shared utilities for the tokenisation operators.

Token ids are stored *packed*: as a binary value of little-endian unsigned 32-bit integers. Training code reads this
format directly (``numpy.frombuffer(ids, "<u4")``), and Spark can move it without serialising individual ids.
"""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from mailgauge.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes

T = TypeVar("T")

ID_LIST_TYPE = pa.list_(pa.uint32())
CACHE_BYTES = 48 << 20


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(directory, name)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], T], vocabulary_path: Path | str
) -> Callable[[], T]:
    """Return a getter for use in tasks that evaluates ``factory(file_bytes)`` once per Python worker.

    The file is read on the driver and broadcast, so executors need no local copy. Its size is independent of the corpus.
    """
    broadcast = spark.sparkContext.broadcast(
        {"content": Path(vocabulary_path).read_bytes()}
    )

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["content"])
        return cache["built"]

    return get_or_create


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one binary value."""
    return to_binary_array(ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets)


def unpack_token_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_token_ids`` into ids and offsets. Nulls are treated as empty."""
    data, offsets = flatten_bytes(values)
    if (offsets % 4).any():
        raise ValueError("Packed token ids take four bytes each.")
    return data.view("<u4"), offsets // 4


class WordCache:
    """Caches token ids per distinct word. Once full it adds no entries; the frequent words are cached by then."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self.encode, self.max_bytes = encode, max_bytes
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], ID_LIST_TYPE)

    def ids_of(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words, and the word ``offsets`` converted to token offsets."""
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self.words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))

        new_words = encoded.dictionary.take(misses)
        all_ids = pa.concat_arrays([self.ids, self.encode(new_words)])
        if self.words.nbytes + new_words.nbytes + all_ids.nbytes <= self.max_bytes:
            self.words, self.ids = pa.concat_arrays([self.words, new_words]), all_ids
        id_lists = all_ids.take(cache_indices[encoded.indices.to_numpy()])
        return (
            id_lists.flatten().to_numpy(),
            lengths_to_offsets(id_lists.value_lengths().to_numpy())[offsets],
        )
