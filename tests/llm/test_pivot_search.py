"""Tests that pivot-based top-k search exactly matches brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import VECTORS_SCHEMA, create_documents_df
from tests.support import create_df, plan_metric, collect_tuples
from thumbscope.llm.pivot_search import (
    PivotBlock,
    PivotLayout,
    PivotRows,
    choose_pivots,
    pivot_distances,
    top_k_by_inner_product,
)


def brute_force_knn(
    query_ids, vectors: dict, k: int, skip_own: bool = True
) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        ranked = sorted(
            (-s, n) for n, s in scores.items() if n != query_id or not skip_own
        )
        rows += [(query_id, rank, n, -s) for rank, (s, n) in enumerate(ranked[:k], 1)]
    return rows


def test_top_k_matches_brute_force_across_blocks_with_ties_and_skew(
    spark, no_broadcast
):
    rng = np.random.default_rng(0)
    vectors = dict(enumerate(rng.integers(-3, 4, (600, 5)).tolist()))
    vectors |= {n: [3, 3, 0, -1, 2] for n in range(0, 600, 3)}
    vectors |= {7: [0] * 5, 14: [10**9, 1, 0, 0, 7]}
    vectors_df = create_df(
        spark, vectors.items(), "vec_id bigint, embedding array<bigint>"
    )
    layout = PivotLayout(pivots=6, block_rows=64, query_rows=30)
    top_k_df = top_k_by_inner_product(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 9, layout=layout
    )
    assert collect_tuples(top_k_df) == brute_force_knn(range(0, 600, 7), vectors, 9)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [0.5, 2.0], 2: [1.0], 3: [], 4: [-1.0, 0.25, 8.0]}
    edge_cases = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [math.inf]),
        (None, [1.0]),
        (2, [1.0]),
    ]
    vectors_df = create_documents_df(
        spark,
        [*valid_vectors.items(), *edge_cases],
        "score",
        "cell",
        schema=VECTORS_SCHEMA,
    )
    top_k_df = top_k_by_inner_product(vectors_df, vectors_df, 20, skip_own=False)
    assert collect_tuples(top_k_df) == brute_force_knn(
        valid_vectors, valid_vectors, 20, skip_own=False
    )
    assert (
        collect_tuples(top_k_by_inner_product(vectors_df, vectors_df.limit(0), 3)) == []
    )
    assert (
        collect_tuples(top_k_by_inner_product(vectors_df.limit(0), vectors_df, 3)) == []
    )


def test_handles_large_components_and_raises_only_on_overflow(spark):
    vectors = {
        1: [2**62, 1, *[0] * 62],
        2: [1, 64 * 10**7],
        3: [0, 64 * 10**7],
        4: [-1, 3],
    }
    vectors_df = create_df(
        spark, vectors.items(), "vec_id bigint, embedding array<bigint>"
    )
    assert collect_tuples(
        top_k_by_inner_product(vectors_df, vectors_df, 3)
    ) == brute_force_knn(vectors, vectors, 3)
    with pytest.raises(Exception, match="does not fit a bigint"):
        top_k_by_inner_product(vectors_df, vectors_df, 3, skip_own=False)


def test_cell_pruning_keeps_shuffle_growth_near_linear(spark, no_broadcast):
    shuffle_totals = []
    for n_clusters in (20, 40):
        rng = np.random.default_rng(n_clusters)
        centroids = rng.normal(size=(n_clusters, 16))
        centroids *= 1_000 / np.linalg.norm(centroids, axis=1, keepdims=True)
        points = np.repeat(centroids, 100, axis=0).astype(int)
        points += rng.integers(-30, 30, points.shape)
        vectors_df = create_df(
            spark, enumerate(points.tolist()), "vec_id bigint, embedding array<bigint>"
        )
        with plan_metric(
            spark, "Exchange", "shuffle records written", "block"
        ) as shuffle_records:
            queries_df, layout = vectors_df.filter("vec_id % 4 = 0"), PivotLayout(
                block_rows=100
            )
            actual = collect_tuples(
                top_k_by_inner_product(queries_df, vectors_df, 5, False, layout)
            )
        expected_ids = np.argsort(-points[::4] @ points.T, kind="stable")[:, :5]
        assert [row[2] for row in actual] == expected_ids.ravel().tolist()
        shuffle_totals.append(sum(shuffle_records))
    assert shuffle_totals[1] < 2.5 * shuffle_totals[0]


def test_bounds_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(40, 16)), 100, axis=0) + 0.05 * rng.normal(
        size=(4000, 16)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = PivotRows(
        np.arange(4000), points, pivot_distances(points, choose_pivots(points, 32))
    )
    block = PivotBlock(rows)
    queries = PivotRows(*(column[::200] for column in rows))
    _, ids, _ = block.search(queries, np.full(20, -np.inf), 5, skip_own=False)
    assert (
        ids.tolist() == np.argsort(-queries.vectors @ points.T)[:, :5].ravel().tolist()
    )
    assert block.evaluated < 0.1 * 20 * 4000
