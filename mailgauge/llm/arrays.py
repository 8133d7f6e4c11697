"""Vectorised array helpers used inside tasks: runs, spans, bytes, words and rolling hashes."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    shifts = np.repeat(starts - lengths.cumsum() + lengths, lengths)
    return shifts + np.arange(len(shifts))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row in each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    offsets = np.append(is_run_start(*columns), True).nonzero()[0]
    return offsets[:-1], offsets[1:] - offsets[:-1]


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, but never across a segment boundary. The result is sorted."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_start = is_run_start(find_segment_indices(offsets, starts))
    is_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the spans, which must be sorted and non-overlapping."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def portions(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a list into slices whose item sizes sum to roughly ``target_size``. An item is never split."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // target_size)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_byte_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Lazily yield the bytes of each slice. Slices may overlap."""
    buffer = data.tobytes()
    return (
        buffer[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
    )


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte spans removed. Spans must be sorted and non-overlapping."""
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(
        data[~spans_to_mask(starts, ends, len(data))], offsets - removed_before
    )


def group_spans_by_segment(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group sorted spans into one list per segment, with positions relative to the segment's start."""
    segment_starts = offsets[find_segment_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - segment_starts, ends - segment_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)


class Words(NamedTuple):
    """The words of multiple texts, flattened into one array."""

    values: pa.Array
    starts: np.ndarray  # offset of each word in the flattened bytes
    ends: np.ndarray
    bounds: np.ndarray  # offsets of the texts in the word array


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace: space and the control characters from tab to carriage return."""
    data, offsets = flatten_bytes(texts)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    word_before = np.append(False, in_word)
    word_after = np.append(in_word, False)
    is_boundary = word_before != word_after
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & word_after)
    ends = np.flatnonzero(is_boundary & word_before)
    return Words(
        to_binary_array(data[in_word], lengths_to_offsets(ends - starts)),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each sliding window of ``width`` values, by repeated doubling."""
    if width == 1:
        return values.astype(np.uint64) * np.uint64(_MULTIPLIER)
    step = 1 if width % 2 else width // 2
    prefix_hashes = rolling_hashes(values, width - step)
    suffix_hashes = (
        prefix_hashes if step == width - step else rolling_hashes(values, step)
    )
    return (
        prefix_hashes[:-step] * np.uint64(pow(_MULTIPLIER, step, 1 << 64))
        + suffix_hashes[width - step :]
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the hashes so that their low bits are as well distributed as their high bits."""
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(_MULTIPLIER)
    return hashes ^ (hashes >> 32)


def release_memory() -> None:
    """Return freed memory to the OS. Arrow's and numpy's allocators otherwise hold their peak until worker exit."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_chunks(texts: pa.Array, target_bytes: int = 2 << 20) -> Iterator[slice]:
    """Yield slices of roughly ``target_bytes`` to bound task memory, since Spark limits batches by row count."""
    yield from portions(byte_lengths(texts), target_bytes)
    release_memory()


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place. Each node points directly to the smallest node in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
