"""Streaming jobs over the change feed. Redelivered updates are exact duplicates and count once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window

from beatbook.functions import to_aliased_columns
from beatbook.functions.codes import is_firearm
from beatbook.functions.parsing import read_date, read_int, read_text
from beatbook.plans.changes.feed import (
    IS_NEW,
    IS_WITHDRAWAL,
    deciding_updates,
    seconds_between,
)
from beatbook.sources.batches import MergeTable
from beatbook.streaming.runner import (
    deduplicate_stream,
    run_append_stream,
    run_merge_stream,
    sum_by,
)


def stream_latest_version(
    updates: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert the change feed into a table holding the latest version of each report."""
    schema = (
        "dr_no bigint, update_id bigint, changed_at timestamp, withdrawn boolean, "
        "date_rptd date, area int, case_status string, updates bigint"
    )
    parsers = {"date_rptd": read_date, "area": read_int, "case_status": read_text}
    detail_exprs = {
        name: f"IF({IS_WITHDRAWAL}, NULL, {parse(name)})"
        for name, parse in parsers.items()
    }
    versions_df = deduplicate_stream(
        updates.select(
            "dr_no",
            "update_id",
            "changed_at",
            *to_aliased_columns(withdrawn=IS_WITHDRAWAL, **detail_exprs),
        )
    ).selectExpr("*", "1L AS updates")

    def upsert(df: DataFrame) -> DataFrame:
        return deciding_updates(df, updates="sum(updates)").select(*versions_df.columns)

    latest_table = MergeTable(updates.sparkSession, f"{out_dir}/latest", schema, upsert)
    run_merge_stream(latest_table, versions_df, out_dir, every)
    return latest_table.read()


def stream_area_windows(
    updates: DataFrame,
    out_dir: str,
    length: str = "24 hours",
    slide: str = "6 hours",
    every: str | None = None,
) -> DataFrame:
    """Count each area's new reports and new firearm reports in sliding ``changed_at`` windows."""
    schema = (
        "window_start timestamp, area int, new_reports bigint, firearm_reports bigint"
    )
    merge_counts = sum_by("window_start", "area")
    windows_table = MergeTable(
        updates.sparkSession, f"{out_dir}/windows", schema, merge_counts
    )
    new_reports_df = updates.filter(IS_NEW).select(
        "update_id",
        "changed_at",
        *to_aliased_columns(
            area=read_int("area"), firearm_reports=f"bigint({is_firearm()} IS TRUE)"
        ),
    )
    windowed_df = (
        deduplicate_stream(new_reports_df)
        .select("*", window("changed_at", length, slide))
        .selectExpr(
            "window.start AS window_start",
            "area",
            "1L AS new_reports",
            "firearm_reports",
        )
    )
    run_merge_stream(windows_table, windowed_df, out_dir, every)
    return windows_table.read()


def stream_quick_amendments(
    updates: DataFrame,
    out_dir: str,
    within_hours: int = 168,
    spread: int = 4,
    every: str | None = None,
) -> DataFrame:
    """Join each new report to its amendments and withdrawals in the next ``within_hours`` hours.

    The stream-stream join buffers both sides in state, keyed by report and time bucket, so a
    micro-batch only probes candidate matches. A match is appended once both sides have arrived.
    The join key is salted into ``spread`` buckets to distribute a hot report across tasks.
    """
    time_bucket_expr = (
        f"floor(unix_seconds(changed_at) / {max(within_hours, 1) * 3600:d})"
    )
    changes_df = updates.selectExpr(
        "update_id",
        "dr_no",
        "change_type",
        "changed_at",
        f"{time_bucket_expr} AS period",
    )
    new_reports_df = (
        changes_df.filter(IS_NEW)
        .dropDuplicates(["update_id"])
        .selectExpr(
            "dr_no", "period", "update_id AS new_update_id", "changed_at AS opened_at"
        )
        .withColumn("period", expr("explode(array(period, period + 1))"))
        .withColumn("share", expr(f"explode(sequence(0L, {spread - 1:d}))"))
    )
    follow_ups_df = changes_df.filter(f"NOT {IS_NEW}").dropDuplicates(["update_id"])
    elapsed_micros_expr = "unix_micros(changed_at) - unix_micros(opened_at)"
    matches_df = (
        follow_ups_df.withColumn(
            "share", expr(f"pmod(xxhash64(update_id), {spread:d})")
        )
        .join(new_reports_df, ["dr_no", "period", "share"])
        .filter(f"{elapsed_micros_expr} BETWEEN 0 AND {within_hours * 3600 * 10**6}L")
        .selectExpr(
            "new_update_id",
            "update_id AS later_update_id",
            "dr_no",
            "change_type",
            f"{seconds_between('opened_at', 'changed_at')} AS seconds_after",
        )
    )
    return run_append_stream("matches", matches_df, out_dir, every)
