"""Tests for exact inner-product search and graph-based ANN search against a brute-force baseline."""

import math

import numpy as np
import pytest

from beatbook.llm import inner_product
from beatbook.llm.inner_product import (
    HIGHEST,
    LOWEST,
    BallTree,
    find_top_inner_products,
)
from beatbook.llm.neighbours import Graph, build_graph_index, search_graph_index
from tests.llm.corpus import with_clashing_columns
from tests.support import create_df, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (None, [1.0, 1.0]),
    (9001, None),
    (9002, [1.0, None]),
    (9003, [math.nan, 1.0]),
    (9004, [-math.inf, 1.0]),
]


def brute_force_top_k(vectors: dict, query_ids, k: int, cost_fn) -> list[tuple]:
    """Return (query ID, rank, vector ID, cost) for each query's top k, in ascending cost order."""
    rows = []
    for query_id in sorted(query_ids):
        costs = sorted(
            (cost_fn(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        rows += [
            (query_id, rank, n, cost)
            for rank, (cost, n) in enumerate(costs[:k], start=1)
        ]
    return rows


def test_top_inner_products_match_brute_force_across_shards_blocks_and_ties(spark):
    rng = np.random.default_rng(0)
    vectors = {n - 20: (rng.integers(-3, 4, 5) / 3).tolist() for n in range(900)}
    vectors |= {n: vectors[0] for n in range(1000, 1400)}
    vectors |= {2000: [], 2020: [0.0] * 5, 2040: [2.5], 2060: [1e12, -1e12, 3.0]}
    vectors_df = create_df(
        spark, SCHEMA, [*vectors.items(), *INVALID_VECTORS, (0, vectors[0])]
    )
    vectors_df = with_clashing_columns(vectors_df)

    def negative_inner_product(query, candidate):
        product = sum(
            math.floor(1024 * a) * math.floor(1024 * b)
            for a, b in zip(query, candidate)
        )
        return -min(max(product, LOWEST), HIGHEST)

    queries_df = vectors_df.filter("vec_id % 20 = 0 OR vec_id > 9000 OR vec_id IS NULL")
    result_df = find_top_inner_products(
        vectors_df, queries_df, k=7, shard_size=140, block_size=30
    )
    expected = brute_force_top_k(
        vectors, [n for n in vectors if n % 20 == 0], 7, negative_inner_product
    )
    assert collect_sorted_rows(result_df) == [(*row, -cost) for *row, cost in expected]


def test_scores_are_clamped_when_components_overflow_int64(spark):
    vectors_df = create_df(
        spark, SCHEMA, [(0, [1.0]), (1, [3e38]), (2, [-3e38]), (3, [0.5])]
    )
    result_df = find_top_inner_products(vectors_df, vectors_df.filter("vec_id = 0"))
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, HIGHEST),
        (0, 2, 3, 1024 * 512),
        (0, 3, 2, LOWEST),
    ]


def test_products_are_exact_beyond_float_precision():
    queries = np.array([[2**40 + 1, 1], [2**62, 0]])
    points = np.array([[2**20 + 1, 1], [-8, 0]])
    assert inner_product.exact_products(queries, points).tolist() == [
        [(2**40 + 1) * (2**20 + 1) + 1, -8 * (2**40 + 1)],
        [HIGHEST, LOWEST],
    ]


def test_ball_tree_prunes_by_bounds_and_shared_score_threshold(monkeypatch):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.integers(-1000, 1000, (32, 8)), 200, axis=0)
    points += rng.integers(-20, 20, points.shape)
    tree = BallTree(np.arange(len(points)), points, leaf_size=50)
    scan_counts = []
    monkeypatch.setattr(
        inner_product,
        "exact_products",
        lambda q, p: scan_counts.append(len(p)) or q @ p.T,
    )
    result = tree.search(np.array([-1]), points[:1], 5, np.array([LOWEST]))
    assert result["score"].to_pylist() == sorted(points @ points[0], reverse=True)[:5]
    assert sum(scan_counts) < len(points) / 4

    scan_counts.clear()
    assert tree.search(np.array([-1]), points[:1], 5, np.array([10**9])).num_rows == 0
    assert not scan_counts


def test_graph_search_has_high_recall_with_clusters_and_duplicates(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 48))
    points[:800] = points[0] + rng.normal(size=(800, 48)) / 50
    points[800:1100] = points[800]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, SCHEMA, vectors.items())

    index_df = build_graph_index(vectors_df, shard_size=1000)
    assert collect_sorted_rows(index_df.selectExpr("explode(vec_ids)")) == [
        (n,) for n in vectors
    ]
    actual = collect_sorted_rows(
        search_graph_index(
            index_df, vectors_df.filter("vec_id % 30 = 0"), block_size=60
        )
    )
    expected = brute_force_top_k(vectors, range(0, 3000, 30), 10, math.dist)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.97 * len(expected)
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(vectors[query_id], vectors[n]) for query_id, _, n, _ in actual],
        rel=1e-14,
    )


def test_small_index_returns_all_candidates_and_excludes_invalid_vectors(spark):
    vectors = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, 1.0],
        4: [1.0],
        5: [1e30, 0.0, 2.0],
    }
    edge_cases = [*INVALID_VECTORS, (6, [0.0, -0.0]), (7, []), (1, vectors[1])]
    vectors_df = with_clashing_columns(
        create_df(spark, SCHEMA, [*vectors.items(), *edge_cases])
    )
    result_df = search_graph_index(build_graph_index(vectors_df), vectors_df)
    padded = {n: [*vector, 0, 0][:3] for n, vector in vectors.items()}
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        padded, padded, 10, math.dist
    )


def test_pruning_drops_occluded_edge_unless_alpha_is_relaxed():
    points = np.array([[0.0], [1.0], [1.1], [-3.0], [9.0]])

    def get_neighbours_after_pruning(alpha: float) -> list[int]:
        graph = Graph(points, np.full((5, 8), 5), np.array([0]))
        graph.prune(np.array([0]), np.array([[4, 3, 2, 1]]), alpha)
        return [node for node in graph.edges[0] if node != graph.nobody]

    assert get_neighbours_after_pruning(1.0) == [1, 3]
    assert get_neighbours_after_pruning(1.2) == [1, 3, 4]
