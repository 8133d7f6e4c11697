"""Tests for byte-level BPE, token piece encoding and sequence packing."""

import math
import random
from base64 import b64encode
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from mailgauge.llm.byte_bpe import BytePairCodec, decode_ids, encode_texts
from mailgauge.llm.packing import assemble_sequences, pack_best_fit, pack_sequences
from mailgauge.llm.token_ids import ID_LIST_TYPE, WordCache, resolve_vocabulary_path
from mailgauge.llm.token_pieces import encode_token_pieces
from mailgauge.llm.word_splitting import find_pattern_matches
from tests.llm import brute_force
from tests.llm.corpora import (
    make_df_with_collisions,
    make_edge_case_documents,
    random_text,
)

EDGE_CASE_TEXTS = [
    "It's  we'LL 12,5%\r\n\r\n  x\t",
    "` `quoted` a`b ``",
    "<|endoftext|> a<|endoftext|>b",
    "e\u0301 \u0301 ΟΔΟΣ İ\u2003\x1c\x85 ½²",
    "a\u0558's 1\U00011de0'll \U000323b0't\ufffd're",
    " " * 700 + "=" * 900,
    random_text("no spaces", 3000).replace(" ", ""),
    "漢字かな交じり文" * 200,
]
DOCUMENTS = [*make_edge_case_documents(), *enumerate(EDGE_CASE_TEXTS, 100)]


def unpack_token_ids(packed):
    return tuple(np.frombuffer(packed, "<u4").tolist())


def test_bpe_encoding_matches_tiktoken_and_round_trips(spark):
    ranks_path = resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encode = brute_force.tiktoken_encoding(ranks_path).encode_ordinary
    rows = decode_ids(
        encode_texts(make_df_with_collisions(spark, DOCUMENTS), ranks_path),
        ranks_path,
        carry=["ids"],
    ).collect()
    expected = [
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in DOCUMENTS
    ]
    assert Counter(
        (row.doc_id, unpack_token_ids(row.ids), bytes(row.decoded)) for row in rows
    ) == Counter(expected)


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    (matches,) = find_pattern_matches(pa.array([text]), kind).to_pylist()
    assert not set(matches).symmetric_difference(
        bytes(encoding.encode_ordinary(text)).decode()
    )


def test_pattern_with_capture_groups_returns_full_matches():
    words = find_pattern_matches(pa.array(["it's", None, ""]), r"'(s|t)|\p{L}+")
    assert words.to_pylist() == [["it", "'s"], [], []]


@pytest.mark.parametrize("seed", range(4))
def test_bpe_matches_tiktoken_with_random_merge_ranks(tmp_path, seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks_path = tmp_path / "made_up.tiktoken"
    ranked_tokens = enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    ranks_path.write_bytes(
        b"".join(b"%s %d\n" % (b64encode(token), rank) for rank, token in ranked_tokens)
    )
    words = [
        *tokens,
        *(bytes(rng.choices(b"ab", k=rng.randint(1, 300))) for _ in range(40)),
        b"aab" * 200,
    ]
    encode = brute_force.tiktoken_encoding(ranks_path).encode_ordinary
    codec = BytePairCodec(ranks_path.read_bytes())
    assert codec.encode(pa.array(words)).to_pylist() == [
        encode(word.decode()) for word in words
    ]
    with pytest.raises(ValueError, match="9999"):
        codec.decode(np.array([1, 9999]), np.array([0, 2]))


@pytest.mark.parametrize(
    "max_bytes, encoded",
    [(1000, [b"a", b"bb", b"ccc"]), (0, [b"a", b"bb", b"ccc", b"a"])],
)
def test_full_word_cache_reencodes_without_changing_output(max_bytes, encoded):
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(list, words.to_pylist()), ID_LIST_TYPE)

    cache = WordCache(encode, max_bytes)
    cache.ids_of(pa.array([b"a", b"bb", b"a"]), np.array([0, 3]))
    ids, offsets = cache.ids_of(pa.array([b"ccc", b"a"]), np.array([0, 1, 1, 2]))
    assert (ids.tolist(), offsets.tolist(), cache_misses) == (
        list(b"ccca"),
        [0, 3, 3, 4],
        encoded,
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_pieces_match_reference_tokenizer(spark, name, by_word):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    expected = []
    for doc_id, text in DOCUMENTS:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 7)
        expected += [
            (doc_id, i // 64, i, len(ids[i : i + 64]), ids[i : i + 64])
            for i in range(0, len(ids), 64)
        ]
    rows = encode_token_pieces(
        make_df_with_collisions(spark, DOCUMENTS),
        resolve_vocabulary_path(name),
        64,
        7,
        by_word=by_word,
    ).collect()
    assert Counter((*row[:4], unpack_token_ids(row.ids)) for row in rows) == Counter(
        expected
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 20), max_size=40))
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    bin_loads = Counter()
    for i, (length, bin_id, offset) in enumerate(
        zip(lengths, *pack_best_fit(lengths, 20))
    ):
        candidate_loads = [load for load in bin_loads.values() if load + length <= 20]
        assert offset == bin_loads[bin_id] == max(candidate_loads, default=0) and (
            bin_id == i
        ) == (not candidate_loads)
        bin_loads[bin_id] += length


def test_hierarchical_packing_is_near_optimal(spark):
    rng = random.Random(1)
    lengths = [min(512, math.ceil(rng.lognormvariate(4.5, 1))) for _ in range(6000)]
    items_df = spark.createDataFrame(list(enumerate(lengths)), "item long, length long")
    rows = pack_sequences(items_df, 512, ["item"], group_size=300, fan_in=4).collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(lengths))
    assert (
        len(brute_force.group_and_validate_sequences(rows, 512))
        <= 1.004 * sum(lengths) / 512
    )


def test_underfull_bins_are_merged_across_groups(spark):
    items_df = spark.range(100).selectExpr("id", "1 AS length")
    assert (
        len(
            brute_force.group_and_validate_sequences(
                pack_sequences(items_df, 100, ["id"], group_size=8).collect(), 100
            )
        )
        == 1
    )


def test_sequences_include_all_pieces_of_edge_case_documents(spark):
    docs_df = make_df_with_collisions(spark, make_edge_case_documents(500))
    pieces_df = encode_token_pieces(
        docs_df, resolve_vocabulary_path("word_bpe_49k.json"), 256, carry=["offset"]
    )
    packed_df = pack_sequences(pieces_df, 256, ["doc_id", "piece"])
    sequences = brute_force.group_and_validate_sequences(packed_df.collect(), 256)
    assert sum(map(len, sequences.values())) == pieces_df.count()
    assert sorted(assemble_sequences(packed_df).collect()) == [
        (sequence_id, b"".join(row.ids for row in rows), [row.offset for row in rows])
        for sequence_id, rows in sorted(sequences.items())
    ]


@pytest.mark.parametrize("length", ["CAST(NULL AS int)", "-1", "11"])
def test_packing_rejects_invalid_length(spark, length):
    with pytest.raises(PySparkException, match="length from 0 to 10"):
        pack_sequences(
            spark.range(1).selectExpr("id", f"{length} AS length"), 10, ["id"]
        )


def test_empty_tables(spark):
    docs_df = make_df_with_collisions(spark, [])
    ranks_path = resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    assert decode_ids(encode_texts(docs_df, ranks_path), ranks_path).isEmpty()
    assert pack_sequences(
        encode_token_pieces(docs_df, resolve_vocabulary_path("word_bpe_49k.json")),
        2048,
        ["doc_id"],
    ).isEmpty()
