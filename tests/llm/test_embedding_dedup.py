"""Tests that graph-based deduplication has high recall and no false positives vs. brute force."""

from __future__ import annotations

import math

import numpy as np

from tests.llm.corpus import VECTORS_SCHEMA, create_documents_df, connected_components
from tests.support import create_df, collect_tuples
from thumbscope.llm.embedding_dedup import GraphLayout, find_near_duplicate_vectors
from thumbscope.llm.flat_graph import MAX_DEGREE, NO_NODE, FlatGraph, robust_prune


def l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def groups(rng, sizes: list[int], noise: float, width: int = 48) -> np.ndarray:
    centroids = np.repeat(
        l2_normalize(rng.normal(size=(len(sizes), width))), sizes, axis=0
    )
    return l2_normalize(
        centroids + noise * l2_normalize(rng.normal(size=centroids.shape))
    )


def exact_adjacency_matrix(points: np.ndarray) -> np.ndarray:
    return (points @ points.T >= 0.95) & ~np.eye(len(points), dtype=bool)


def test_robust_prune_drops_occluded_candidate():
    angles = np.array([0.0, 0.3, 0.35, -0.5])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[0, 1, 2, 3] + [NO_NODE] * MAX_DEGREE])
    assert set(robust_prune(points, np.array([0]), candidates)[0]) == {NO_NODE, 1, 3}


def test_range_search_has_high_recall_inside_and_outside_dense_cluster():
    rng = np.random.default_rng(0)
    points = np.vstack([groups(rng, [400], 0.1), groups(rng, [2] * 400, 0.22)])
    medoids = np.arange(0, 1200, 150)
    graph = FlatGraph.build(points, medoids, 0.95, beam=24)
    actual = graph.range_search(np.arange(1200), medoids)
    expected = exact_adjacency_matrix(points)
    for subset in (slice(400), slice(400, None)):
        assert (actual | actual.T)[subset][expected[subset]].mean() > 0.99


def test_multilevel_blocking_on_skewed_data_has_high_recall_without_double_counting(
    spark, no_broadcast
):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [
            groups(rng, [700], 0.08),
            groups(rng, [300], 0.21),
            groups(rng, [250], 0.0),
            groups(rng, [1] * 300 + [2] * 200 + [6] * 20, 0.2),
        ]
    )
    points = rng.permutation(points)
    df = create_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    rows = collect_tuples(
        find_near_duplicate_vectors(df, layout=GraphLayout(block_rows=256, fan_out=8))
    )

    adjacency = exact_adjacency_matrix(points)
    n_links = np.array([row[1] for row in rows])
    n_expected = adjacency.sum(axis=1)
    assert (n_links <= n_expected).all()
    assert n_links.sum() / n_expected.sum() > 0.99
    recall = (n_links[n_expected > 0] / n_expected[n_expected > 0]).mean()
    assert recall > 0.97 and abs(rows[0][4] - recall) < 0.03
    first_links = [
        (n, int(row.argmax())) for n, row in enumerate(adjacency) if row.any()
    ]
    sparse_links = [
        (a, b) for a, b in np.argwhere(adjacency & (n_expected < 290)[:, None]).tolist()
    ]
    roots = connected_components(range(len(points)), first_links + sparse_links)
    assert all(roots[row[2]] == roots[row[0]] for row in rows)
    assert np.mean([row[2] == roots[row[0]] for row in rows]) > 0.98


def test_audit_sample_grows_for_rare_links_and_recall_is_null_without_links(spark):
    rng = np.random.default_rng(2)
    points = groups(rng, [1] * 1_500 + [2] * 60, 0.21)
    df = create_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    low_recall_layout = GraphLayout(
        overlap=1, block_rows=128, audit_rows=8, min_recall=0.0
    )
    result_df = find_near_duplicate_vectors(df, layout=low_recall_layout)
    rows = collect_tuples(result_df, "n_links", "audit_recall", "audit_links")
    n_expected = exact_adjacency_matrix(points).sum()
    assert rows[0][2] == n_expected > 100
    assert rows[0][1] == round(sum(row[0] for row in rows) / n_expected, 6) < 1

    unlinked_df = find_near_duplicate_vectors(df.limit(30))
    assert set(collect_tuples(unlinked_df, "audit_recall", "audit_links")) == {
        (None, 0)
    }


def test_invalid_vectors_have_no_links_and_transitive_matches_share_component(spark):
    def from_polar(angle: float, length: float = 1.0) -> list[float]:
        return [length * math.cos(angle), length * math.sin(angle)]

    rows = [
        (1, from_polar(0.6)),
        (2, from_polar(0.3, 1e200)),
        (3, from_polar(0)),
        (3, from_polar(0)),
        (4, [5.0]),
        (5, from_polar(0.92)),
    ]
    rows += [(6, None), (7, [0.0]), (8, [0.0]), (9, [1.0, None])]
    rows += [(10, [math.inf]), (11, [math.nan]), (12, []), (None, from_polar(0))]
    df = create_documents_df(spark, rows, "kept", "shard", schema=VECTORS_SCHEMA)
    expected = [(1, 1, 1, True), (2, 3, 1, False), (3, 2, 1, False), (4, 2, 1, False)]
    expected += [(n, 0, n, True) for n in range(5, 13)]
    assert (
        collect_tuples(
            find_near_duplicate_vectors(df).drop("audit_recall", "audit_links")
        )
        == expected
    )
    assert collect_tuples(find_near_duplicate_vectors(df.limit(0))) == []
