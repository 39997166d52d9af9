"""Approximate nearest neighbour search using one robustly pruned directed graph per shard.

The graph follows Subramanya et al., "DiskANN" (2019). Points are inserted in batches of increasing
size (Manohar et al., "ParlayANN", 2024), so every step is vectorized over many points.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc

from beatbook.llm import columnar
from beatbook.llm.stages import repartition_and_group, workspace
from beatbook.llm.vectors import (
    QUERIES_PER_BLOCK,
    top_k_per_query,
    partition_vectors,
    select_finite_vectors,
    search_shards,
)
from beatbook.sources.scratch import materialize

INDEX_SCHEMA = (
    "shard int, node int, vec_ids array<bigint>, vector array<double>, "
    "neighbours array<int>, is_entry boolean"
)
NUM_ENTRY_POINTS = 32
BATCH_SIZE = 256

_ROWS_IN_CACHE = 16


def build_graph_index(
    candidates: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    degree: int = 40,
    beam: int = 48,
    alpha: float = 1.2,
    shard_size: int = 8_192,
) -> DataFrame:
    """Build a sharded graph index of the valid vectors, as a DataFrame to store and search.

    Each node has at most ``degree`` edges, chosen among the nodes visited by a beam search of width
    ``beam``. An edge is pruned if a selected neighbour is ``alpha`` times closer to its target.

    Rows with a null id, and vectors that are null, zero or contain a null or non-finite component,
    are dropped. Rows are deduplicated by id, and identical vectors within a shard share a node.
    Short vectors are zero-padded. Other columns are ignored.
    """
    if degree < 4 or alpha < 1:
        raise ValueError("degree must be at least 4, and alpha at least 1.")
    with workspace(candidates.sparkSession) as store:
        vectors = _filter_valid_vectors(candidates, id_column, vector_column)
        sharded_df, num_shards, width = partition_vectors(
            vectors, "shard", shard_size, store
        )

        def build_shard_index(shard: pa.Table) -> pa.Table:
            return _index_shard(shard, width, degree, beam, alpha)

        return materialize(
            repartition_and_group(sharded_df, num_shards, "shard").applyInArrow(
                build_shard_index, INDEX_SCHEMA
            )
        )


def search_graph_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    beam: int = 96,
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance
    in double precision. Every shard is searched with a beam width of at least ``k + 1``. Ties are
    broken by the smaller id, and a query never matches its own id. Queries are preprocessed like
    the indexed rows. The result is empty if the index or the query table is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    max_shard_id, width = index.selectExpr("max(shard)", "max(size(vector))").first()
    shard_ids = range((max_shard_id or 0) + 1)
    with workspace(index.sparkSession) as store:
        vectors = _filter_valid_vectors(queries, id_column, vector_column)
        blocks = partition_vectors(vectors, "block", block_size, store)
        width = max(width or 0, blocks.width)
        search_fn = partial(_search_shard, k=k, beam=max(beam, k + 1), width=width)
        matches_df = search_shards(
            index, shard_ids, blocks.rows, blocks.count, search_fn, "double"
        )
        return materialize(top_k_per_query(matches_df, asc("score"), k))


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return select_finite_vectors(df, id_column, vector_column).filter(
        "exists(vector, x -> x != 0)"
    )


def _index_shard(
    shard: pa.Table, width: int, degree: int, beam: int, alpha: float
) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    vectors = columnar.to_matrix(shard["vector"], width)
    points, row_to_node = np.unique(vectors, axis=0, return_inverse=True)
    graph = Graph.build(points, degree, beam, alpha)
    nodes = np.arange(len(points), dtype=np.int32)
    id_offsets = columnar.lengths_to_offsets(np.bincount(row_to_node)).astype(np.int32)
    return pa.table(
        {
            "shard": shard["shard"][: len(points)],
            "node": nodes,
            "vec_ids": pa.ListArray.from_arrays(
                id_offsets, ids[np.lexsort((ids, row_to_node))]
            ),
            "vector": columnar.to_list_array(points),
            "neighbours": columnar.to_list_array(graph.edges.astype(np.int32)),
            "is_entry": np.isin(nodes, graph.entries),
        }
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam: int, width: int
) -> pa.Table:
    shard = shard.sort_by("node")
    points = columnar.to_matrix(shard["vector"], width)
    edges = columnar.from_list_array(shard["neighbours"])[0].reshape(len(points), -1)
    graph = Graph(points, edges, np.flatnonzero(shard["is_entry"].to_numpy()))
    ids, id_offsets = columnar.from_list_array(shard["vec_ids"])

    results = []
    for batch in block.to_batches(BATCH_SIZE):
        queries = columnar.to_matrix(batch["vector"], width)
        nearest, _ = graph.beam_search(queries, beam)
        rows, cols = np.nonzero(nearest != graph.nobody)
        nodes = nearest[rows, cols]
        scores = np.linalg.norm(points[nodes] - queries[rows], axis=1)
        # Ties are broken by the smaller id, so only a node's first ids can reach the top k.
        id_counts = np.minimum(np.diff(id_offsets)[nodes], k + 1)
        query_ids = np.repeat(batch["vec_id"].to_numpy()[rows], id_counts)
        vec_ids = ids[columnar.concat_ranges(id_offsets[nodes], id_counts)]
        scores = np.repeat(scores, id_counts)
        order = np.lexsort((vec_ids, scores, query_ids))
        order = order[query_ids[order] != vec_ids[order]]
        top_k_indices = order[_positions_within_runs(query_ids[order]) < k]
        matches = pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})
        results.append(matches.take(top_k_indices))
    return pa.concat_tables(results)


def _positions_within_runs(values: np.ndarray) -> np.ndarray:
    lengths = np.diff(columnar.run_offsets(values))
    return columnar.concat_ranges(np.zeros_like(lengths), lengths)


class Graph:
    """Proximity graph for one shard.

    Unused edge slots point to ``nobody``, a sentinel node at infinite distance.
    """

    def __init__(self, points: np.ndarray, edges: np.ndarray, entries: np.ndarray):
        self.nobody = len(points)
        self.centre = np.median(points, axis=0)
        self.points = np.vstack([points - self.centre, np.zeros(points.shape[1])])
        self.squares = np.append(np.square(self.points[:-1]).sum(axis=1), np.inf)
        self.edges = edges
        self.entries = entries

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int, alpha: float) -> "Graph":
        """Insert distinct points in a seeded random order, in batches that double in size."""
        order = np.random.default_rng(0).permutation(len(points))
        graph = cls(points, np.full((len(points), degree), len(points)), order[:1])
        num_inserted = 1
        while num_inserted < len(points):
            nodes = order[num_inserted : num_inserted + min(num_inserted, BATCH_SIZE)]
            _, visited = graph.beam_search(points[nodes], beam)
            graph.prune(nodes, visited, alpha)
            graph._link_back(nodes, alpha)
            num_inserted += len(nodes)
            # Use multiple entry points so a search does not start stuck in one dense cluster.
            graph.entries = order[: min(num_inserted, NUM_ENTRY_POINTS)]
        graph._enter_unreached_nodes()
        return graph

    def beam_search(
        self, queries: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest nodes found and all nodes expanded for each query."""
        queries = queries - self.centre
        seen = np.zeros(len(queries) * (self.nobody + 1), dtype=bool)
        # Beam entries are encoded as 2 * node, with the low bit set until the node is expanded.
        beam = np.full((len(queries), width), 2 * self.nobody)
        distances = np.full(beam.shape, np.inf)
        visited = []
        active = np.arange(len(queries))
        frontier = np.tile(self.entries, (len(queries), 1))
        while len(active):
            seen_indices = frontier + active[:, None] * (self.nobody + 1)
            unseen = np.where(seen.take(seen_indices), self.nobody, frontier)
            seen[seen_indices] = True
            merged = np.hstack(
                [distances[active], self._distances(queries[active], unseen)]
            )
            row_starts = np.arange(0, merged.size, merged.shape[1])
            nearest = np.argsort(merged)[:, :width] + row_starts[:, None]
            distances[active] = merged.take(nearest)
            candidates = np.hstack([beam[active], 2 * unseen + (unseen != self.nobody)])
            beam[active] = candidates.take(nearest)

            is_unexpanded = (beam & 1).astype(bool)
            active = np.flatnonzero(is_unexpanded.any(axis=1))
            positions = is_unexpanded[active].argmax(axis=1)
            beam[active, positions] -= 1
            visited.append(np.full(len(queries), self.nobody))
            visited[-1][active] = beam[active, positions] // 2
            frontier = self.edges[visited[-1][active]]
        return beam // 2, np.column_stack(visited)

    def prune(self, nodes: np.ndarray, candidates: np.ndarray, alpha: float) -> None:
        """Select diverse neighbours from ``candidates``, leaving a quarter of the edge slots free.

        Each step picks the nearest candidate that is closer to the node than to any selected
        neighbour. If there is none, the rule is relaxed: a selected neighbour must be ``alpha``
        times closer to exclude a candidate.
        """
        rows = np.arange(len(nodes))
        distances = self._distances(self.points[nodes], candidates)
        by_distance = rows[:, None], np.argsort(distances)
        candidates = candidates[by_distance]
        distances = distances[by_distance]
        vectors = self.points[candidates]
        squared_norms = self.squares[candidates]
        dot_products = vectors @ vectors.transpose(0, 2, 1)
        dist_to_selected = np.where(candidates == self.nobody, -np.inf, np.inf)
        self.edges[nodes] = self.nobody
        for slot in range(self.edges.shape[1] * 3 // 4):
            priority = (dist_to_selected > distances).astype(np.int8) + (
                alpha**2 * dist_to_selected > distances
            )
            best = priority.argmax(axis=1)
            self.edges[nodes, slot] = np.where(
                priority[rows, best], candidates[rows, best], self.nobody
            )
            dist_to_best = (
                squared_norms
                + squared_norms[rows, best, None]
                - 2 * dot_products[rows, best]
            )
            np.minimum(dist_to_selected, dist_to_best, out=dist_to_selected)
            dist_to_selected[rows, best] = -np.inf

    def _distances(self, origins: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared distances from each origin to the corresponding row of ``nodes``."""
        dot_products = np.empty(nodes.shape)
        for start in range(0, len(nodes), _ROWS_IN_CACHE):
            rows = slice(start, start + _ROWS_IN_CACHE)
            vectors = self.points.take(nodes[rows], axis=0)
            dot_products[rows] = (vectors @ origins[rows, :, None])[:, :, 0]
        return (
            self.squares.take(nodes)
            - 2 * dot_products
            + np.vecdot(origins, origins)[:, None]
        )

    def _link_back(self, nodes: np.ndarray, alpha: float) -> None:
        """Add the reverse of each new edge, and prune nodes that exceed the maximum degree."""
        degree = self.edges.shape[1]
        targets = self.edges[nodes].ravel()
        sources = np.repeat(nodes, degree)
        order = np.argsort(targets, kind="stable")[
            : np.count_nonzero(targets != self.nobody)
        ]
        targets, sources = targets[order], sources[order]
        round_ids, slots = np.divmod(_positions_within_runs(targets), degree)
        for round_id in np.unique(round_ids):
            in_round = round_ids == round_id
            unique_targets, rows = np.unique(targets[in_round], return_inverse=True)
            incoming = np.full((len(unique_targets), degree), self.nobody)
            incoming[rows, slots[in_round]] = sources[in_round]
            candidates = np.sort(np.hstack([self.edges[unique_targets], incoming]))
            self.edges[unique_targets] = candidates[:, :degree]
            overflow_rows = np.flatnonzero(candidates[:, degree] != self.nobody)
            for start in range(0, len(overflow_rows), BATCH_SIZE):
                batch = overflow_rows[start : start + BATCH_SIZE]
                self.prune(unique_targets[batch], candidates[batch], alpha)

    def _enter_unreached_nodes(self) -> None:
        """Add entry points until every node is reachable."""
        reached = np.zeros(self.nobody + 1, dtype=bool)
        reached[self.nobody] = True
        frontier = self.entries
        while len(frontier):
            reached[frontier] = True
            neighbours = np.unique(self.edges[frontier])
            frontier = neighbours[~reached[neighbours]]
            if not len(frontier):
                frontier = np.flatnonzero(~reached)[:1]
                self.entries = np.append(self.entries, frontier)
