"""Tests for the toxicity model and pipeline stages, using a synthetic corpus with invented toxic words."""

import random
from collections import Counter
from zlib import crc32

import pytest

import corpus_pipeline
from mailgauge.llm import queries
from mailgauge.llm.toxicity import fit_toxicity
from tests.llm import brute_force
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_df_with_collisions,
    make_edge_case_documents,
    random_text,
)

TOXIC_WORDS = ["zorblat", "quixnik", "vlump", "snorkwit", "Twonky!"]
DOCUMENT_SCHEMA = "doc_id long, text string, n_chars long"
SHARED_PASSAGE = random_text("shared", 60)
INJECTED_TEXTS = {
    1000: random_text("copied", 80),
    1001: random_text("copied", 80),
    1002: random_text("nearly", 2000),
    1003: random_text("nearly", 2000) + " end",
    1004: f"{random_text(1004, 200)} {SHARED_PASSAGE}",
    1005: f"{SHARED_PASSAGE} {random_text(1005, 200)}",
    1006: SHARED_PASSAGE,
}


def is_toxic(doc_id):
    return doc_id < 1000 and doc_id % 7 == 0


def make_document_text(doc_id):
    toxic_words = (
        random.Random(doc_id).sample(TOXIC_WORDS, 2) if is_toxic(doc_id) else []
    )
    return " ".join([random_text(doc_id, 40), *toxic_words])


def write_tables(spark, data_dir, label_fn):
    texts = {
        doc_id: make_document_text(doc_id) for doc_id in range(700)
    } | INJECTED_TEXTS
    rows = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, label_fn(doc_id)) for doc_id in range(0, 700, 2)] + [
        (1, None),
        (None, 1),
        (5000, 1),
        (0, 1),
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), lambda doc_id: int(is_toxic(doc_id))
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return queries.train_toxicity_model(spark, corpus)


def test_held_out_labels_do_not_leak_into_training(spark, model, tmp_path):
    def flip_held_out_label(doc_id):
        return int(is_toxic(doc_id) != (crc32(str(doc_id).encode()) % 5 == 0))

    assert (
        queries.train_toxicity_model(
            spark, write_tables(spark, tmp_path, flip_held_out_label)
        )
        == model
    )


def test_model_flags_toxic_suffix_of_long_text_but_not_edge_cases(spark, model):
    docs_df = make_df_with_collisions(
        spark,
        [
            *make_edge_case_documents(),
            (99, f"{random_text(0, 50_000)} ZORBLAT, vlump."),
        ],
    )
    scores = docs_df.select("doc_id", model.score("text")).collect()
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [99]
    assert all(0 <= score <= 1 for _, score in scores)


def test_model_trains_on_small_sample_with_edge_case_rows(spark):
    docs_df = make_df_with_collisions(
        spark,
        [
            *((doc_id, make_document_text(doc_id)) for doc_id in range(20, 700)),
            *make_edge_case_documents(100),
        ],
    )
    model = fit_toxicity(
        docs_df, spark.range(28, 700, 14), 1 / 7, max_examples=200, max_terms=20
    )
    flagged_rows = docs_df.filter(model.score("text") >= 0.5).collect()
    assert sorted(row.doc_id for row in flagged_rows) == list(range(21, 700, 7))


def test_toxicity_depends_on_relative_term_frequency(spark):
    def make_text(doc_id, n_words, term_count):
        return " ".join([random_text(doc_id, n_words), *["grubnik"] * term_count])

    train_df = make_df_with_collisions(
        spark,
        [
            (doc_id, make_text(doc_id, 60, 4 if is_toxic(doc_id) else doc_id % 2))
            for doc_id in range(700)
        ],
    )
    model = fit_toxicity(train_df, spark.range(0, 700, 14), 1 / 7)
    test_df = make_df_with_collisions(
        spark,
        [
            (1, make_text(-1, 60, 1)),
            (2, make_text(-2, 60, 3)),
            (3, make_text(-3, 20_000, 3)),
        ],
    )
    assert [
        row.doc_id for row in test_df.filter(model.score("text") >= 0.5).collect()
    ] == [2]


def test_model_flags_nothing_without_discriminative_terms(spark):
    docs_df = make_df_with_collisions(
        spark, [(doc_id, "all texts alike") for doc_id in range(50)]
    )
    assert docs_df.filter(
        fit_toxicity(docs_df, spark.range(5), 0.1).score("text") >= 0.5
    ).isEmpty()


def test_model_scores_zero_without_positive_examples(spark):
    model = fit_toxicity(make_df_with_collisions(spark, []), spark.range(3), 0.1)
    assert make_df_with_collisions(spark, [(1, "vlump")]).select(
        model.score("text")
    ).collect() == [(0.0,)]


def test_pipeline_removes_only_toxic_and_duplicate_content(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    brute_force.group_and_validate_sequences(pieces, 2048)
    expected_texts = {
        doc_id: make_document_text(doc_id)
        for doc_id in range(700)
        if not is_toxic(doc_id)
    }
    expected_texts |= {
        doc_id: INJECTED_TEXTS[doc_id] for doc_id in (1001, 1002, 1004)
    } | {1005: random_text(1005, 200)}
    expected = queries.build_training_pieces(
        make_df_with_collisions(spark, list(expected_texts.items()))
    ).collect()
    assert sorted(piece[:-2] for piece in pieces) == sorted(expected)


# IDs of the edge-case documents that each stage is expected to drop.
DROPPED_IDS = {
    "toxicity": [],
    "exact_dedup": [1, 7, None, None],
    "simhash_dedup": [2, 3, 7, 12, 2**62, None, None],
    "substring_dedup": [12, 2**62],
}


@pytest.mark.parametrize("name", DROPPED_IDS)
def test_stage_preserves_all_columns_of_edge_case_documents(spark, corpus, name):
    input_rows = [
        (doc_id, text, text and len(text) or None)
        for doc_id, text in make_edge_case_documents()
    ]
    docs_df = make_df_with_collisions(spark, input_rows, DOCUMENT_SCHEMA)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus)
    assert result_df.dtypes == docs_df.dtypes
    actual = result_df.collect()
    assert Counter(row.doc_id for row in actual) + Counter(
        DROPPED_IDS[name]
    ) == Counter(row[0] for row in input_rows)
    assert all(
        list(row[3:]) == COLLIDING_COLUMNS and (row.n_chars or 0) == len(row.text or "")
        for row in actual
    )
    assert [row.doc_id for row in actual if row[:3] not in input_rows] == [6] * (
        name == "substring_dedup"
    )


def test_packing_includes_all_edge_case_documents(spark, corpus):
    pieces = corpus_pipeline.pack(
        spark, make_df_with_collisions(spark, make_edge_case_documents()), corpus
    ).collect()
    brute_force.group_and_validate_sequences(pieces, 2048)
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        doc_id for doc_id, _ in make_edge_case_documents()
    )


def test_pipeline_returns_no_pieces_for_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
