"""Brute-force reference implementations that compute each operator's expected output."""

import re
from base64 import b64decode
from collections import defaultdict

import numpy as np
import tiktoken
import xxhash

from mailgauge.llm.word_splitting import SPLIT_PATTERN


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_removal_masks(docs, ngram_size):
    """Return a boolean mask of the words to remove for each (id, text) pair."""

    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]

    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for ngram in get_ngrams(text):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    masks = [np.zeros(len(split_words(text)), bool) for _, text in docs]
    for (doc_id, text), mask in zip(docs, masks):
        for start, ngram in enumerate(get_ngrams(text)):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                mask[start : start + ngram_size] = True
    return masks


def byte_removal_masks(docs, min_length):
    texts = [(text or "").encode() for _, text in docs]
    masks = [np.zeros(len(text), bool) for text in texts]
    seen = set()
    for _, text, index in sorted(
        (doc[0], texts[index], index)
        for index, doc in enumerate(docs)
        if doc[0] is not None
    ):
        for start in range(len(text) - min_length + 1):
            if text[start : start + min_length] in seen:
                masks[index][start : start + min_length] = True
            seen.add(text[start : start + min_length])
    return masks


def spans_of(mask):
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def simhash(text, shingle=3):
    words = (text or "").encode().lower().split()
    num_shingles = max(len(words) - shingle + 1, min(len(words), 1))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42)
            for i in range(num_shingles)
        ],
        "<u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(num_shingles, 64)
        .sum(axis=0)
    )
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > num_shingles)


def connected_components(ids, adjacency):
    """Return the minimum ID in each node's connected component, given a symmetric adjacency matrix."""
    labels = np.array(ids)
    while not np.array_equal(
        labels,
        new_labels := np.minimum(
            labels, np.where(adjacency, labels, labels.max()).min(axis=1)
        ),
    ):
        labels = new_labels
    return labels.tolist()


def hamming_groups(ids, fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    return connected_components(
        ids, np.bitwise_count(values[:, None] ^ values) <= radius
    )


def cosine_adjacency(vectors, labels, threshold):
    unit_vectors = np.array(vectors, np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & np.equal.outer(
        labels, labels
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def tiktoken_encoding(rank_file):
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def group_and_validate_sequences(rows, capacity):
    """Group rows by sequence ID, asserting that each sequence is contiguous and within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sum(
            prev_row.length for prev_row in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences
