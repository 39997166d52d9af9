"""Exact maximum inner product search (MIPS) using branch and bound on ball trees.

For a ball with centre ``c`` and radius ``r``, ``q . c + r |q|`` is an upper bound on the score (Ram
and Gray, "Maximum inner-product search using cone trees", 2012).
"""

import heapq
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, floor, lit, transform

from beatbook.llm.columnar import to_matrix
from beatbook.llm.stages import workspace
from beatbook.llm.vectors import (
    QUERIES_PER_BLOCK,
    top_k_per_query,
    partition_vectors,
    select_finite_vectors,
    search_shards,
)
from beatbook.sources.scratch import materialize

LEAF_SIZE = 128
QUERY_WAVE_GROWTH_FACTOR = 8
LOWEST, HIGHEST = -(2**63), 2**63 - 1

_ROUNDING_TOLERANCE = 1e-9


def find_top_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_size: int = 16_384,
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each component ``x`` is quantized to ``floor(scale * x)``, so scores are exact integers, clamped
    to the 64-bit range. Ties go to the smaller id, and a query never matches its own id.

    Shards are searched in waves of increasing size. After each wave, every query's current k-th
    score is passed to the remaining shards, which prune all nodes that cannot reach it.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, and short vectors are zero-padded. Other columns are ignored, and empty
    input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")

    def quantize(df: DataFrame) -> DataFrame:
        vectors = select_finite_vectors(df, id_column, vector_column)
        return vectors.withColumn(
            "vector", transform("vector", lambda x: floor(x * scale))
        )

    with workspace(candidates.sparkSession) as store:
        shards = partition_vectors(quantize(candidates), "shard", shard_size, store)
        blocks = partition_vectors(quantize(queries), "block", block_size, store)
        search = partial(_search_shard, k=k, width=max(shards.width, blocks.width))
        query_rows = blocks.rows.withColumn("floor", lit(None).cast("bigint"))
        top_k, wave = None, range(1)
        while True:
            matches = search_shards(
                shards.rows, wave, query_rows, blocks.count, search, "bigint"
            )
            matches = (
                matches if top_k is None else matches.unionByName(top_k.drop("rank"))
            )
            top_k = top_k_per_query(matches, desc("score"), k)
            wave = range(
                wave.stop, min(wave.stop * QUERY_WAVE_GROWTH_FACTOR, shards.count)
            )
            if not wave:
                return materialize(top_k)
            top_k = store(top_k)
            cutoffs = top_k.filter(f"rank = {k}").selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            query_rows = blocks.rows.join(cutoffs, "vec_id", "left")


def _search_shard(shard: pa.Table, block: pa.Table, k: int, width: int) -> pa.Table:
    tree = BallTree(shard["vec_id"].to_numpy(), to_matrix(shard["vector"], width))
    cutoffs = block["floor"].fill_null(LOWEST).to_numpy()
    return tree.search(
        block["vec_id"].to_numpy(), to_matrix(block["vector"], width), k, cutoffs
    )


class _BallNode(NamedTuple):
    centre: np.ndarray
    radius: float
    members: np.ndarray
    halves: tuple

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        radius = self.radius + _ROUNDING_TOLERANCE * (
            self.radius + np.linalg.norm(self.centre)
        )
        return np.maximum(queries @ self.centre + radius * norms, LOWEST)


class BallTree:
    """A ball tree over the integer vectors of one shard."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        id_order = np.argsort(ids)
        self.ids = ids[id_order]
        self.points = points[id_order]
        self.root = self._enclose(np.arange(len(ids)), leaf_size)

    def _enclose(self, members: np.ndarray, leaf_size: int) -> _BallNode:
        points = self.points[members].astype(np.float64)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(members) > leaf_size:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            ordered = members[np.argsort(points @ (right_pivot - left_pivot))]
            children = tuple(
                self._enclose(half, leaf_size) for half in np.array_split(ordered, 2)
            )
        return _BallNode(centre, distances.max(), members, children)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, cutoffs: np.ndarray
    ) -> pa.Table:
        """Return each query's top ``k`` points among those that score at least its cutoff.

        The queries traverse the tree as a batch, visiting the node with the highest upper bound
        first. A query prunes a node if its own bound for that node is below its k-th score.
        """
        sentinel = len(self.ids)
        top_indices = np.full((len(queries), k), sentinel)
        top_scores = np.full((len(queries), k), LOWEST)
        cutoffs = cutoffs.copy()
        float_queries = queries.astype(np.float64)
        norms = np.linalg.norm(float_queries, axis=1)
        tiebreaker, heap = count(), []

        def push_node(node: _BallNode, active: np.ndarray) -> None:
            bounds = node.upper_bounds(float_queries[active], norms[active])
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), node, active, bounds)
            )

        def scan_leaf(members: np.ndarray, active: np.ndarray) -> None:
            scores = exact_products(queries[active], self.points[members])
            can_improve = scores.max(axis=1) >= cutoffs[active]
            active = active[can_improve]
            scores = scores[can_improve]
            is_self_match = self.ids[members] == query_ids[active, None]
            indices = np.hstack(
                [top_indices[active], np.where(is_self_match, sentinel, members)]
            )
            scores = np.hstack(
                [top_scores[active], np.where(is_self_match, LOWEST, scores)]
            )
            order = np.lexsort((indices, ~scores))[:, :k]
            top_indices[active] = np.take_along_axis(indices, order, axis=1)
            top_scores[active] = np.take_along_axis(scores, order, axis=1)
            cutoffs[active] = np.maximum(cutoffs[active], top_scores[active, -1])

        push_node(self.root, np.arange(len(queries)))
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= cutoffs[active]]
            if not len(active):
                continue
            for child in node.halves:
                push_node(child, active)
            if not node.halves:
                scan_leaf(node.members, active)

        rows, cols = np.nonzero(
            (top_indices != sentinel) & (top_scores >= cutoffs[:, None])
        )
        return pa.table(
            {
                "query_id": query_ids[rows],
                "vec_id": self.ids[top_indices[rows, cols]],
                "score": top_scores[rows, cols],
            }
        )


def exact_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of integer vectors, using floats when that is exact."""
    left = queries.astype(np.float64)
    right = points.astype(np.float64)
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < 2**53:
        return (left @ right.T).astype(np.int64)
    products = queries.astype(object) @ points.astype(object).T
    return np.clip(products, LOWEST, HIGHEST).astype(np.int64)
