"""Global and per-group top-N selection, and exact percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc

from beatbook.functions import to_aliased_columns
from beatbook.operators.joins import join_lookup
from beatbook.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows per group by an ``ORDER BY`` clause, numbered in ``rank``.

    Spark limits each group to ``n`` rows per task before the shuffle, so groups may be any size.
    """
    rank = (
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{rank} AS rank").filter(f"rank <= {n:d}")


def top_k(
    df: DataFrame,
    metric_col: str,
    tie_breaker: str,
    k: int,
    ascending: bool = False,
    keep_nulls: bool = False,
) -> DataFrame:
    """Return the ``k`` rows with the highest or lowest ``metric_col``, numbered in ``rank``.

    Rows with a null metric are dropped unless ``keep_nulls`` is set, in which case they sort lowest.
    """
    if not keep_nulls:
        df = df.filter(f"{metric_col} IS NOT NULL")
    sort_cols = (
        asc(metric_col) if ascending else desc(metric_col),
        asc_nulls_last(tie_breaker),
    )
    order_by = (
        f"{metric_col} {'ASC' if ascending else 'DESC'}, {tie_breaker} NULLS LAST"
    )
    return (
        df.orderBy(*sort_cols)
        .limit(k)
        .selectExpr("*", f"row_number() OVER (ORDER BY {order_by}) AS rank")
    )


def filter_group_minimum(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Keep the rows with their group's minimum ``value_col``, including ties and duplicates.

    Only groups with differing values need a lookup, and rows are never gathered into a single
    partition per group.
    """
    bounds = df.groupBy(group_col).agg(
        *to_aliased_columns(_least=f"min({value_col})", _most=f"max({value_col})")
    )
    group_minima = materialize(bounds.filter("_least < _most").drop("_most"))
    joined_df = join_lookup(df, group_minima, [group_col], "left")
    return joined_df.filter(f"{value_col} = coalesce(_least, {value_col})").select(
        *df.columns
    )


def filter_weighted_group_minimum(
    weighted_df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Like ``filter_group_minimum``, but each input row represents ``copies`` rows.

    Duplicates are aggregated first, and each task keeps only its local minima before the second
    shuffle, which reduces a skewed group to its few distinct tied rows.
    """
    columns = [name for name in weighted_df.columns if name != "copies"]
    aggregated_df = weighted_df.groupBy(*columns).agg(
        *to_aliased_columns(copies="sum(copies)")
    )
    rank = f"rank() OVER (PARTITION BY {group_col} ORDER BY {value_col} NULLS LAST)"
    ranked_df = aggregated_df.selectExpr("*", f"{rank} AS _rank")
    return ranked_df.filter(f"_rank = 1 AND {value_col} IS NOT NULL").drop("_rank")


def value_at_percentile(
    value_col: str, percent: int, cumulative_count: str, total_count: str
) -> str:
    """Return a SQL aggregate for the nearest-rank percentile of a histogram.

    It selects the value at position ceil(percent * total_count / 100). ``cumulative_count`` is the
    number of observations up to and including a row's value.
    """
    return f"min(CASE WHEN 100 * {cumulative_count} >= {percent:d} * {total_count} THEN {value_col} END)"
