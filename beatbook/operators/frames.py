"""DataFrame utilities shared across jobs."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatbook.functions import to_aliased_columns
from beatbook.sources.scratch import estimate_size_bytes

T = TypeVar("T")

BYTES_PER_TASK = 16 * 2**20


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, evaluating each expensive expression only once per row.

    Catalyst inlines a projected expression into every downstream filter on it, so a range check
    would parse a coordinate four times. Generator output is not inlined. Filters on other columns
    are still pushed down to the scan.
    """
    for name, sql in expressions.items():
        df = df.withColumn(name, expr(f"explode(array({sql}))"))
    return df


def select_by_position(df: DataFrame, **positions: int) -> DataFrame:
    """Select and alias columns by zero-based position, regardless of their original names."""
    num_columns = len(df.columns)
    for name, position in positions.items():
        if not 0 <= position < num_columns:
            raise ValueError(
                f"Position {position} of {name} is outside the {num_columns} columns."
            )
    numbered = df.toDF(*(f"_{position}" for position in range(num_columns)))
    return numbered.select(
        *to_aliased_columns(**{name: f"_{idx}" for name, idx in positions.items()})
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def count_by(df: DataFrame, *keys: str, **derived_keys: str) -> DataFrame:
    """Group by columns and named expressions, returning the row count as ``incidents``."""
    return df.groupBy(*keys, *to_aliased_columns(**derived_keys)).agg(
        *to_aliased_columns(incidents="count(*)")
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-intensive DataFrame to use every core.

    Adaptive query execution sizes partitions by bytes and would coalesce it into one or two tasks.
    The core count is a minimum: larger inputs get more, up to ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions_by_size = min(
        estimate_size_bytes(df) // BYTES_PER_TASK, shuffle_partitions
    )
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, partitions_by_size), *keys
    )


def fill_missing_counts(
    counts: DataFrame, group_columns: Sequence[str], axis: str, values: Column
) -> DataFrame:
    """Return a row per group and ``axis`` value in the array ``values``, filling gaps with 0."""
    all_keys = (
        counts.select(*group_columns)
        .distinct()
        .select(*group_columns, values.alias("_values"))
    )
    all_keys = all_keys.selectExpr(*group_columns, f"explode(_values) AS {axis}")
    return all_keys.join(counts, [*group_columns, axis], "left").fillna(
        {"incidents": 0}
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], at_once: int | None = None
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(max_workers=at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
