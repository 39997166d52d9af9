"""Change feed semantics and delivery lateness metrics."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns, quoted
from beatbook.operators.ordering import with_window_columns
from beatbook.sources.folder import DataFolder

# Changes to a report are applied in this order, regardless of publication time.
CHANGE_ORDER = ("changed_at", "update_id")
IS_WITHDRAWAL = "(change_type = 'withdraw')"
IS_NEW = "(change_type = 'new')"

LATE_AFTER_SECONDS = 3600


def seconds_between(start: str, end: str) -> str:
    """Return a SQL expression for the seconds from ``start`` to ``end``, floored to an integer."""
    micros = f"(unix_micros({end}) - unix_micros({start}))"
    return f"(({micros} - pmod({micros}, 1000000)) DIV 1000000)"


def deciding_updates(updates: DataFrame, /, **totals: str) -> DataFrame:
    """Return each report's latest change. ``totals`` override columns with aggregates of all its changes.

    ``max`` is insensitive to order and duplicates, so the feed can be processed in arbitrary batches.
    """
    excluded_columns = {"dr_no", *CHANGE_ORDER, *totals}
    detail_columns = [
        quoted(name) for name in updates.columns if name not in excluded_columns
    ]
    latest_expr = f"max(struct({', '.join([*CHANGE_ORDER, *detail_columns])}))"
    latest_updates = updates.groupBy("dr_no").agg(
        *to_aliased_columns(_last=latest_expr, **totals)
    )
    return latest_updates.select("dr_no", "_last.*", *totals)


def measure_lateness(updates: DataFrame) -> DataFrame:
    """Count deliveries and distinct, late and out-of-order updates per UTC publication date.

    An update is out of order (``overtaken``) if a later change to its report was published first.
    """
    deduplicated = updates.groupBy(
        "update_id", "dr_no", "changed_at", "published_at"
    ).agg(*to_aliased_columns(deliveries="count(*)"))
    in_publication_order = with_window_columns(
        deduplicated,
        groups=["dr_no"],
        order=["published_at", *CHANGE_ORDER],
        running={"newest_change": ("max", "changed_at")},
    )
    lag_expr = seconds_between("changed_at", "published_at")
    utc_date_expr = (
        "date_from_unix_date(int(floor(unix_seconds(published_at) / 86400)))"
    )
    return in_publication_order.groupBy(
        *to_aliased_columns(published_date=utc_date_expr)
    ).agg(
        *to_aliased_columns(
            deliveries="sum(deliveries)",
            updates="count(*)",
            late_updates=f"count_if({lag_expr} > {LATE_AFTER_SECONDS})",
            max_lag_seconds=f"max({lag_expr})",
            overtaken="count_if(newest_change > changed_at)",
        )
    )


def update_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for late, duplicate and out-of-order updates in the change feed."""
    return measure_lateness(DataFolder(spark, data_dir).updates())
