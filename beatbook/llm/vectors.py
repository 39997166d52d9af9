"""Shared vector search helpers for building and cogrouping candidate shards and query blocks."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from beatbook.llm.stages import (
    MaterializeFunction,
    column,
    repartition_and_group,
    get_num_partitions,
)

QUERIES_PER_BLOCK = 16_384


class PartitionedVectors(NamedTuple):
    """Hash-partitioned vectors, with the partition count and the maximum vector dimension."""

    rows: DataFrame
    count: int
    width: int


def select_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``vec_id`` and ``vector``, dropping rows with a null, NaN or infinity in either."""
    vectors = df.select(
        column(id_column, "bigint").alias("vec_id"),
        column(vector_column, "array<double>").alias("vector"),
    )
    return vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )


def partition_vectors(
    vectors: DataFrame,
    partition_column: str,
    partition_size: int,
    materialize_temp: MaterializeFunction,
) -> PartitionedVectors:
    """Hash-partition vectors by id, which avoids skew even when many vectors are identical.

    Rows are deduplicated by id, keeping the vector that sorts first.
    """
    deduplicated = materialize_temp(
        vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_vectors, max_dimension = deduplicated.selectExpr(
        "count(*)", "max(size(vector))"
    ).first()
    num_partitions = get_num_partitions(num_vectors, partition_size)
    partitioned = deduplicated.withColumn(
        partition_column, expr(f"int(pmod(xxhash64(vec_id), {num_partitions}))")
    )
    return PartitionedVectors(partitioned, num_partitions, max(max_dimension or 0, 1))


def search_shards(
    candidates: DataFrame,
    shards: range,
    queries: DataFrame,
    num_blocks: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Call ``search`` once for each pair of candidate shard and query block.

    ``search`` must return ``query_id``, ``vec_id`` and ``score``. A task holds only one shard and
    one block in memory at a time, regardless of the total number of candidates and queries.
    """
    left = candidates.filter(col("shard").between(shards[0], shards[-1]))
    left = left.selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS block")
    right = queries.selectExpr(
        "*", f"explode(sequence({shards[0]}, {shards[-1]})) AS shard"
    )
    left, right = (
        repartition_and_group(side, len(shards) * num_blocks, "shard", "block")
        for side in (left, right)
    )

    def search_if_nonempty(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            search(shard, block) if shard.num_rows and block.num_rows else pa.table({})
        )

    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    return left.cogroup(right).applyInArrow(search_if_nonempty, schema)


def top_k_per_query(matches: DataFrame, score_order: Column, k: int) -> DataFrame:
    """Return the top ``k`` matches per query with their ``rank``; ties go to the smaller id."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )
