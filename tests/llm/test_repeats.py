"""Tests for word-level and byte-level substring deduplication."""

from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailgauge.llm.arrays import lengths_to_offsets
from mailgauge.llm.substring_dedup import remove_repeated_passages
from mailgauge.llm.suffix_dedup import remove_repeated_bytes
from mailgauge.llm.suffix_sorting import build_suffix_arrays
from tests.llm import brute_force
from tests.llm.brute_force import spans_of, split_words
from tests.llm.corpora import (
    get_executed_plan,
    make_df_with_collisions,
    make_edge_case_documents,
    random_text,
    make_overlapping_documents,
)


def assert_passages_removed(spark, docs, window, **options):
    expected = [
        (
            doc_id,
            len(mask),
            mask.sum(),
            *spans_of(mask),
            " ".join(compress(split_words(text), ~mask)),
        )
        for (doc_id, text), mask in zip(
            docs, brute_force.word_removal_masks(docs, window)
        )
    ]
    rows = remove_repeated_passages(
        make_df_with_collisions(spark, docs), window, **options
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            *map(tuple, r.spans),
            " ".join(split_words(r.kept_text)),
        )
        for r in rows
    ]
    assert Counter(actual) == Counter(expected)


def assert_bytes_removed(spark, docs, min_length, **options):
    expected = [
        (
            doc_id,
            len(mask),
            mask.sum(),
            *spans_of(mask),
            bytes(compress((text or "").encode(), ~mask)),
        )
        for (doc_id, text), mask in zip(
            docs, brute_force.byte_removal_masks(docs, min_length)
        )
    ]
    rows = remove_repeated_bytes(
        make_df_with_collisions(spark, docs), min_length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, r.n_removed, *map(tuple, r.spans), bytes(r.kept_bytes))
        for r in rows
    ]
    assert Counter(actual) == Counter(expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes), max_size=6
    )
)
def test_suffix_arrays_match_sorted_suffixes(strings):
    offsets = lengths_to_offsets(np.array([len(string) for string in strings], int))
    expected = [
        start + pos
        for text, start in zip(strings, offsets)
        for pos in sorted(range(len(text)), key=lambda i: text[i:])
    ]
    assert (
        build_suffix_arrays(
            np.frombuffer(b"".join(strings), np.uint8), offsets
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "window, shard_bytes", [(13, 1 << 20), (13, 500), (8, 2000), (20, 2000), (1, 2000)]
)
def test_removes_overlapping_repeated_passages(spark, window, shard_bytes):
    assert_passages_removed(
        spark,
        make_overlapping_documents(shard_bytes + window),
        window,
        shard_bytes=shard_bytes,
    )


@pytest.mark.parametrize(
    ("length", "group_size", "shard_bytes"),
    [(40, 32, 1 << 20), (25, 2, 1000), (9, 4, 3000), (2, 9, 3000)],
)
def test_removes_overlapping_repeated_bytes(spark, length, group_size, shard_bytes):
    assert_bytes_removed(
        spark,
        make_overlapping_documents(length),
        length,
        group_size=group_size,
        shard_bytes=shard_bytes,
    )


@pytest.mark.parametrize(
    "docs",
    [make_edge_case_documents(), [], [(None, None)], [(1, "")]],
    ids=["odd", "none", "null", "empty"],
)
def test_dedup_handles_edge_case_documents(spark, docs):
    assert_passages_removed(spark, docs, 13)
    assert_bytes_removed(spark, docs, 100)


def test_detects_longer_repeats_containing_frequent_line(spark):
    common_line = random_text("line", 11)
    docs = [
        (i, f"{random_text(i % 290, 9)} {common_line} {random_text(-1 - i % 280, 9)}")
        for i in range(300)
    ]
    assert_passages_removed(spark, docs, 13, shard_bytes=8000)
    assert_bytes_removed(spark, docs, 100, shard_bytes=8000)


def test_preserves_whitespace_outside_removed_passages(spark):
    docs = [(1, "a b c"), (2, " x\n\na  b\tc \ny "), (3, None)]
    rows = remove_repeated_passages(
        make_df_with_collisions(spark, docs), 3, carry=["key", "n_words"]
    ).collect()
    assert sorted(
        (row.doc_id, row.key, row.n_words, row.kept_text) for row in rows
    ) == [
        (1, "key", 3, "a b c"),
        (2, "key", 5, " x\n\ny "),
        (3, "key", 0, None),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_dedup_plan_scans_input_once(spark, tmp_path, remove):
    make_df_with_collisions(spark, make_overlapping_documents(0)).write.parquet(
        str(tmp_path / "docs")
    )
    assert (
        get_executed_plan(remove(spark.read.parquet(str(tmp_path / "docs")), 13)).count(
            "FileScan"
        )
        == 1
    )
