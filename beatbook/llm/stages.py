"""Shared operator helpers for partitioning work and materializing intermediate results."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, xxhash64

from beatbook.functions import quoted
from beatbook.operators.joins import choose_join_strategy
from beatbook.sources.scratch import temporary_scratch_dir

MaterializeFunction = Callable[[DataFrame], DataFrame]

MAX_TASKS = 200_000
_STAGE_SPARK_CONF = {
    # A materialized table survives executor loss, so its shuffle files are safe to clean up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch of texts has several off-heap copies, on both the JVM and Python sides.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def column(name: str, data_type: str) -> Column:
    """Return the named column cast to ``data_type``, quoting any special characters in its name."""
    return col(quoted(name)).cast(data_type)


def select_keyed_texts(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, ``text`` and any extra columns.

    The first two form a composite key that identifies a document even when ids are duplicated.
    """
    text = column(text_column, "string")
    doc_id = column(id_column, "bigint").alias("doc_id")
    return docs.select(
        doc_id, xxhash64(text).alias("text_hash"), text.alias("text"), *extra_columns
    )


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str, id_column: str, text_column: str
) -> DataFrame:
    """Join documents to a narrow materialized table keyed as in ``select_keyed_texts``.

    The table is broadcast if it is small. Otherwise a shuffle hash join shuffles the texts once
    and avoids sorting them.
    """
    same_id = docs[quoted(id_column)].cast("bigint").eqNullSafe(decisions["doc_id"])
    same_text = (
        xxhash64(docs[quoted(text_column)].cast("string")) == decisions["text_hash"]
    )
    strategy = choose_join_strategy(decisions) or "shuffle_hash"
    return docs.join(decisions.hint(strategy), same_id & same_text, how)


def get_num_partitions(size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed for ``size`` items, with a minimum of one."""
    return max(1, math.ceil((size or 0) / partition_size))


def repartition_and_group(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Repartition and group by ``keys`` so that most groups run in their own task.

    Adaptive execution sizes partitions by bytes, so it would coalesce small but expensive groups.
    """
    return df.repartition(min(3 * num_groups, MAX_TASKS), *keys).groupBy(*keys)


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce executor disk and memory usage."""
    previous_conf = {key: spark.conf.get(key) for key in _STAGE_SPARK_CONF}
    try:
        for key, value in _STAGE_SPARK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[MaterializeFunction]:
    """Yield a function that materializes DataFrames in a shared scratch directory.

    The tables are deleted on exit, so the caller's result must not depend on them.
    """
    table_ids = count()
    with temporary_scratch_dir(spark, "workspace") as scratch_dir, step_settings(spark):

        def materialize_temp(df: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{next(table_ids)}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize_temp
