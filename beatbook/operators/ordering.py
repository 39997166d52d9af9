"""Row numbers, running aggregates and lead values over groups that are too large for one task.

Rows are range-partitioned, so a large group spans several partitions. Each partition is processed
independently, and a summary of at most two rows per partition carries values across boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from beatbook.functions import to_aliased_columns
from beatbook.sources.scratch import checkpoint

# SQL templates that combine the aggregate of preceding partitions with that of the current one.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({carried} + {own}, {carried}, {own})",
    "min": "least({carried}, {own})",
    "max": "greatest({carried}, {own})",
}
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1 in ``order``; output partitions follow the same order."""
    # Break ties by input partition ID to spread heavily duplicated rows across partitions.
    sorted_df = df.selectExpr("*", "spark_partition_id() AS _origin").orderBy(
        *order, "_origin"
    )
    partitioned_df = checkpoint(
        sorted_df.selectExpr(
            "* EXCEPT (_origin)",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_sizes = partitioned_df.groupBy("_block").agg(
        *to_aliased_columns(_rows="count(*)", _last_id="max(_id)")
    )
    offsets = partition_sizes.selectExpr(
        "_block", "sum(_rows) OVER (ORDER BY _block) - _last_id AS _shift"
    )
    return partitioned_df.join(broadcast(offsets), "_block").selectExpr(
        f"_id + _shift AS {output_col}", "* EXCEPT (_block, _id, _shift)"
    )


def with_window_columns(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, tuple[str, str]] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns over groups of any size, in ascending ``order``.

    ``running`` maps an output column to ``(aggregate, expression)``, computed over the group's rows
    up to and including the current row; the aggregate is ``sum``, ``min`` or ``max``. ``following``
    maps an output column to an expression evaluated on the group's next row, like ``lead``.
    """
    running = running or {}
    following = following or {}
    order_by = ", ".join(order)
    # Range boundaries are sampled, so checkpoint to give every consumer the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*groups, *order).selectExpr(
            "*",
            f"struct({', '.join(groups)}) AS _group",
            "spark_partition_id() AS _block",
        )
    )

    local_window = f"PARTITION BY _block, _group ORDER BY {order_by}"
    cross_partition_window = "PARTITION BY _group ORDER BY _block"
    summary_exprs = {}
    carry_exprs = {}
    output_exprs = {}
    for name, (aggregate, expr) in running.items():
        summary_exprs[f"_{name}"] = f"{aggregate}({expr})"
        carry_exprs[f"_{name}"] = (
            f"{aggregate}(_{name}) OVER ({cross_partition_window} {_PRECEDING_FRAME})"
        )
        local_aggregate = (
            f"{aggregate}({expr}) OVER ({local_window} {_CUMULATIVE_FRAME})"
        )
        output_exprs[name] = _COMBINE_TEMPLATES[aggregate].format(
            carried=f"_{name}", own=local_aggregate
        )
    for name, expr in following.items():
        summary_exprs[f"_{name}"] = f"min_by({expr}, struct({order_by}))"
        carry_exprs[f"_{name}"] = f"lead(_{name}) OVER ({cross_partition_window})"
        output_exprs[name] = f"lead({expr}, 1, _{name}) OVER ({local_window})"

    # Any group that crosses a partition boundary is the first group of some partition.
    first_groups = (
        partitioned_df.groupBy("_block")
        .agg(*to_aliased_columns(_group="min(_group)"))
        .select("_group")
    )
    boundary_values = (
        partitioned_df.join(broadcast(first_groups), "_group", "left_semi")
        .groupBy("_block", "_group")
        .agg(*to_aliased_columns(**summary_exprs))
        .select("_block", "_group", *to_aliased_columns(**carry_exprs))
    )
    joined_df = partitioned_df.join(
        broadcast(boundary_values), ["_block", "_group"], "left"
    )
    return joined_df.select(*df.columns, *to_aliased_columns(**output_exprs))
