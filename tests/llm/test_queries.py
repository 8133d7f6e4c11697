"""Validate each query against reference SQL, a brute-force implementation or held-out labels."""

import html
import math
import re
from hashlib import sha256
from itertools import compress
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from mailgauge.llm import queries, sql
from mailgauge.llm.token_ids import resolve_vocabulary_path
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_documents


def table(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module", params=["sample", "odd"])
def corpus(request, sample_tables, tmp_path_factory):
    """Return the path to the sample tables, or to synthetic ones with unique IDs and null, duplicate and long texts."""
    if request.param == "sample":
        return sample_tables
    data_dir = tmp_path_factory.mktemp("odd")
    texts = [text for _, text in make_edge_case_documents(3000)]
    pages = {
        "url": [None, "", "HTTP://A.Org/fr/?x"],
        "html": [None, "<article></article>", "<article>a&lt;</article>"],
    }
    vectors = {
        "embedding": [[1.0, 0.0], [1.0, 0.3], [1.0, 0.7], [1.0, 0.0]],
        "label": [1, 1, 1, 2],
    }
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "pages": {"page_id": range(3), **pages},
        "embeddings": {"vec_id": range(4), **vectors},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def docs(corpus):
    return [
        (doc_id, text or "")
        for doc_id, text in table(corpus, "documents", "doc_id", "text")
    ]


@pytest.mark.parametrize("name", ["exact_dedup", "substring_dedup", "url_filter"])
def test_query_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.read_parquet(f"{corpus}/{view}.parquet").create_view(view)
        expected = connection.sql(getattr(sql, name.upper()))
        result_df = getattr(queries, name)(spark, corpus)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_best_fit_packing(spark, corpus, docs):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("word_bpe_49k.json")))
    expected = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        pieces = enumerate(
            ids[start : start + 2048] for start in range(0, len(ids), 2048)
        )
        expected += [
            (doc_id, i, i * 2048, len(piece), crc32(pack_token_ids(piece)))
            for i, piece in pieces
        ]
    rows = queries.best_fit_packing(spark, corpus).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert len(brute_force.group_and_validate_sequences(rows, 2048)) <= math.ceil(
        1.003 * sum(row.length for row in rows) / 2048
    )


def test_byte_bpe_round_trip(spark, corpus, docs):
    encode = brute_force.tiktoken_encoding(
        resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    ).encode_ordinary
    expected = [
        (
            doc_id,
            len(encode(text)),
            sha256(pack_token_ids(encode(text))).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in docs
    ]
    assert_same_rows(queries.byte_bpe_round_trip(spark, corpus), expected)


def test_suffix_array_dedup(spark, corpus, docs):
    expected = []
    for (doc_id, text), mask in zip(docs, brute_force.byte_removal_masks(docs, 100)):
        digest = sha256(bytes(compress(text.encode(), ~mask))).hexdigest()
        expected.append(
            (
                doc_id,
                len(mask),
                int(mask.sum()),
                len(brute_force.spans_of(mask)),
                digest,
            )
        )
    assert_same_rows(queries.suffix_array_dedup(spark, corpus), expected)


def test_simhash_dedup(spark, corpus, docs):
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [brute_force.simhash(text) for _, text in docs]
    expected = zip(
        ids,
        [f"{value:016x}" for value in fingerprints],
        brute_force.hamming_groups(ids, fingerprints, 3),
    )
    assert_same_rows(queries.simhash_dedup(spark, corpus).drop("kept"), expected)


def test_embedding_dedup(spark, corpus):
    ids, vectors, labels = zip(
        *table(corpus, "embeddings", "vec_id", "embedding", "label")
    )
    adjacency = brute_force.cosine_adjacency(vectors, labels, 0.93)
    expected = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        brute_force.connected_components(ids, adjacency),
    )
    assert_same_rows(queries.embedding_dedup(spark, corpus).drop("kept"), expected)


def test_html_extraction_returns_article_text(spark, corpus):
    expected = []
    for page_id, url, page in table(corpus, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>",
            re.search("(?s)<article>.*</article>", page or "<article></article>")[0],
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.html_extraction(spark, corpus), expected)


def test_toxicity_on_held_out_labels(spark, large_tables):
    labels = dict(table(large_tables, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_tables).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    clean, toxic = (
        [row.predicted for row in rows if row.held_out and labels.get(row.doc_id) == y]
        for y in (0, 1)
    )
    assert np.mean(toxic) >= 0.85 and np.mean(clean) <= 0.01
