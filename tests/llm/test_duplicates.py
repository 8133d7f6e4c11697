"""Tests for exact, SimHash and embedding-based deduplication."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailgauge.llm import bk_trees, frames, simhash
from mailgauge.llm.embedding_dedup import CollisionSearch, find_embedding_duplicates
from mailgauge.llm.exact_dedup import exact_duplicates, md5_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    get_executed_plan,
    make_df_with_collisions,
    make_edge_case_documents,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def clustered_fingerprints(seed, count):
    """Generate distinct fingerprints within a small Hamming distance of one of three cluster centres."""
    rng = np.random.default_rng(seed)
    fingerprints = rng.choice(
        np.array([0, 2**64 - 1, 0x123456789ABCDEF0], np.uint64), count
    )
    for _ in range(6):
        fingerprints ^= np.uint64(1) << rng.choice(
            np.arange(0, 64, 3, dtype=np.uint64), count
        )
    return rng.permutation(np.unique(fingerprints))


@pytest.mark.parametrize(
    ("keep", "content_hash"),
    [("smallest", md5_bytes), ("largest", lambda text: F.length(text) % 3)],
    ids=["md5", "colliding"],
)
def test_exact_dedup_groups_byte_identical_texts(spark, keep, content_hash):
    docs = [
        *make_edge_case_documents(),
        *[(i, "hot") for i in range(100, 400)],
        (20, "Hot"),
        (21, "hot "),
    ]
    expected = []
    for doc_id, text in docs:
        group_ids = [
            other_id
            for other_id, other_text in docs
            if (other_text or "") == (text or "")
        ]
        canonical_id = {"smallest": min, "largest": max}[keep](
            set(group_ids) - {None}, default=None
        )
        expected.append((doc_id, canonical_id, len(group_ids), doc_id == canonical_id))
    result_df = exact_duplicates(
        make_df_with_collisions(spark, docs), keep, content_hash=content_hash
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
    assert "Python" not in get_executed_plan(result_df)


def test_saturated_key_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(frames, "SIEVE_WORDS", 2)
    candidates, non_candidates = frames.split_by_candidate_keys(
        spark.range(1000), "id", spark.range(0, 1000, 10)
    )
    candidates, non_candidates = (
        {row.id for row in df.collect()} for df in (candidates, non_candidates)
    )
    assert (
        candidates > set(range(0, 1000, 10))
        and non_candidates == set(range(1000)) - candidates
    )


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = clustered_fingerprints(1, 600)
    probes = clustered_fingerprints(2, 300)
    offsets = np.array([0, 1, 200, len(values)])
    forest = bk_trees.build_forest(values, offsets)
    tree_ids = np.arange(len(probes)) % 3
    matches = bk_trees.search(forest, probes, tree_ids, radius)
    actual = [
        pair
        for probe_ids, nodes in matches
        for pair in zip(probe_ids, forest.nodes[nodes])
    ]
    expected = [
        (probe_id, value)
        for probe_id, tree_id in enumerate(tree_ids)
        for value in values[offsets[tree_id] : offsets[tree_id + 1]]
        if (value ^ probes[probe_id]).bit_count() <= radius
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("broadcast_nodes", [10**6, -1], ids=["broadcast", "joined"])
def test_sharding_skewed_buckets_preserves_connected_components(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", broadcast_nodes)
    fingerprints = clustered_fingerprints(3, 500)
    df = spark.createDataFrame(
        list(enumerate(fingerprints.view(np.int64).tolist())),
        "id long, fingerprint long",
    )
    rows = (
        simhash.cluster_fingerprints(df, radius=3, blocks=4, shard_size=8)
        .orderBy("id")
        .collect()
    )
    expected = brute_force.hamming_groups(range(len(fingerprints)), fingerprints, 3)
    assert [row.component_id for row in rows] == expected and 3 < len(
        set(expected)
    ) < len(fingerprints)


def test_simhash_dedup_handles_edge_case_documents(spark):
    docs = [
        *make_edge_case_documents(),
        (30, "ONE"),
        (31, "Two  Wörds"),
        (32, "two\nwörds"),
        (33, "two wÖrds"),
    ]
    rows = simhash.simhash_duplicates(make_df_with_collisions(spark, docs)).collect()
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in docs]
    assert Counter((row.doc_id, row.fingerprint % 2**64) for row in rows) == Counter(
        fingerprints
    )
    dropped = Counter((row.doc_id, row.component_id) for row in rows if not row.kept)
    assert dropped == Counter(
        [(2, 1), (3, 1), (None, 1), (None, 9), (2**62, 10), (12, 11), (30, 4), (32, 31)]
    )


def test_embedding_dedup_matches_brute_force_on_dense_clusters(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((300, 24))[
        np.append(np.arange(300), rng.integers(0, 3, 200))
    ]
    vectors = centres + 0.02 * rng.standard_normal(centres.shape)
    vectors[400:430] = vectors[0]
    labels = (rng.random(500) < 0.2).astype(int).tolist()
    vectors_df = make_df_with_collisions(
        spark, list(zip(range(500), vectors.tolist(), labels)), VECTOR_SCHEMA
    )
    result_df = find_embedding_duplicates(
        vectors_df, CollisionSearch(block_size=64), label_column="label"
    )
    adjacency = brute_force.cosine_adjacency(vectors, labels, 0.93)
    groups = brute_force.connected_components(range(500), adjacency)
    assert sorted(result_df.collect()) == [
        (i, adjacency[i].sum(), groups[i], i == groups[i]) for i in range(500)
    ]


def test_embedding_dedup_recall_and_precision_near_threshold(spark):
    rng = np.random.default_rng(5)
    bases = np.linalg.qr(rng.standard_normal((800, 64, 2)))[0]
    cosines = np.repeat([0.9301, 0.9299], 400)[:, None]
    neighbours = cosines * bases[:, :, 0] + np.sqrt(1 - cosines**2) * bases[:, :, 1]
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(np.vstack([bases[:, :, 0], neighbours]).tolist())
    ]
    result = sorted(
        find_embedding_duplicates(
            make_df_with_collisions(spark, rows, VECTOR_SCHEMA),
            CollisionSearch(block_size=512),
        ).collect()
    )
    assert sum(row.n_links for row in result[:400]) >= 0.98 * 400
    assert not any(row.n_links for row in result[400:800])


def test_embedding_dedup_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    rows += [(24, [1.0] * 5000, 1), (None, [-1.0, 2.0], 1)]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e200, 2e200], 1),
        (None, [1e-200, 2e-200], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicates
    ]
    result_df = find_embedding_duplicates(
        make_df_with_collisions(spark, rows + duplicates, VECTOR_SCHEMA),
        label_column="label",
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_empty_tables(spark):
    assert exact_duplicates(make_df_with_collisions(spark, [])).isEmpty()
    assert simhash.simhash_duplicates(make_df_with_collisions(spark, [])).isEmpty()
    assert find_embedding_duplicates(
        make_df_with_collisions(spark, [], VECTOR_SCHEMA), label_column="label"
    ).isEmpty()
