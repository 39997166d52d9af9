"""Connected components by iterative graph contraction."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatbook.functions import to_aliased_columns
from beatbook.operators.joins import join_lookup
from beatbook.sources.scratch import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a representative of its ``component``.

    Edges are split into partitions of bounded size. Each task finds its partition's local
    components, every node takes its lowest-ranked candidate label, and the edges are relabelled.
    The ranking hash is reseeded every iteration, so even a long chain shrinks by a constant factor
    each time (Bögeholz, Brand and Todor, 2020). Nodes that have only self-loops are omitted.
    """
    node_type = dict(edges.dtypes)["a"]
    label_mappings = []
    while True:
        normalized_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(normalized_edges.distinct())
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        seed = len(label_mappings)
        candidate_labels = (
            edges.repartitionByRange(num_partitions, "a", "b")
            .select(
                "*",
                *to_aliased_columns(
                    a_rank=f"xxhash64({seed}, a)", b_rank=f"xxhash64({seed}, b)"
                ),
            )
            .mapInArrow(
                _make_partition_merger(),
                f"node {node_type}, component {node_type}, rank bigint",
            )
        )
        min_rank_label = to_aliased_columns(component="min_by(component, rank)")
        label_mappings.append(
            materialize(candidate_labels.groupBy("node").agg(*min_rank_label))
        )
        if num_partitions == 1:
            break
        edges = relabel(
            relabel(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
        )

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = materialize(relabel(mapping, "component", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component; unlabelled nodes are left unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _component")
    joined = join_lookup(df, lookup, [column], "left")
    output_columns = {name: name for name in df.columns} | {
        column: f"coalesce(_component, {column})"
    }
    return joined.select(*to_aliased_columns(**output_columns))


def _make_partition_merger() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the partition function as a closure so executors do not need this package installed."""

    def find_local_components(batches):
        batches = list(batches)
        if not batches:
            return
        edges = pa.Table.from_batches(batches)
        endpoints = pa.chunked_array(
            edges["a"].chunks + edges["b"].chunks
        ).combine_chunks()
        encoded = endpoints.dictionary_encode()
        nodes = encoded.dictionary
        node_idx = encoded.indices.to_numpy()
        rank = np.empty(len(nodes), dtype=np.int64)
        rank[node_idx] = np.concatenate(
            [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
        )

        rank_order = np.argsort(rank)
        a, b = np.argsort(rank_order)[node_idx].reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]

        representative = rank_order[root]
        yield pa.record_batch(
            {
                "node": nodes.take(rank_order),
                "component": nodes.take(representative),
                "rank": rank[representative],
            }
        )

    return find_local_components
