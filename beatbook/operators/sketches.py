"""Aggregate rows into mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from beatbook.functions import to_aliased_columns

MERGE_GROUPS = 256


def aggregate_sketches(
    df: DataFrame, keys: Mapping[str, str], **sketches: tuple[str, str]
) -> DataFrame:
    """Return the row count (as ``incidents``) and the named sketches for each key.

    Each sketch is a pair of aggregate expressions: one builds it and one merges its column.
    Every task builds partial sketches. On a large input a key has too many for a single task to
    merge, so they are merged in two stages.
    """
    build_exprs = {name: aggregates[0] for name, aggregates in sketches.items()}
    merge_exprs = {name: aggregates[1] for name, aggregates in sketches.items()}
    return (
        df.select(
            "*", *to_aliased_columns(_part=f"spark_partition_id() % {MERGE_GROUPS}")
        )
        .groupBy(*to_aliased_columns(**keys), "_part")
        .agg(*to_aliased_columns(incidents="count(*)", **build_exprs))
        .groupBy(*keys)
        .agg(*to_aliased_columns(incidents="sum(incidents)", **merge_exprs))
    )
