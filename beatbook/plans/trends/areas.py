"""Incident counts per area by month, hour of the week and day.

Incidents are pre-aggregated, so every window holds at most one row per time bucket.
"""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.functions.parsing import read_clock_time
from beatbook.operators.frames import count_by, fill_missing_counts
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import checkpoint

HOURS_PER_WEEK = 168


def count_area_months(incidents: DataFrame) -> DataFrame:
    """Count incidents by ``area`` and report ``month_start``, dropping rows missing either."""
    valid_incidents = incidents.dropna(subset=["area", "date_rptd"])
    return count_by(valid_incidents, "area", month_start="trunc(date_rptd, 'month')")


def compute_monthly_trends(incidents: DataFrame) -> DataFrame:
    """Compute gap-filled monthly counts with year-over-year ratios and trailing 12-month totals."""
    counts = checkpoint(count_area_months(incidents))
    calendar = counts.selectExpr(
        "sequence(min(month_start), max(month_start), INTERVAL 1 MONTH)"
    )
    month_window = "PARTITION BY area ORDER BY month_start"
    year_ago_expr = f"lag(incidents, 12) OVER ({month_window})"
    return fill_missing_counts(
        counts, ["area"], "month_start", calendar.scalar()
    ).select(
        "*",
        *to_aliased_columns(
            year_ago=year_ago_expr,
            year_ratio=f"try_divide(incidents, {year_ago_expr})",
            trailing_total=f"sum(incidents) OVER ({month_window} ROWS 11 PRECEDING)",
        ),
    )


def count_week_hours(incidents: DataFrame, shift_hours: int = 8) -> DataFrame:
    """Count incidents per area for each hour of the week and the shift starting at that hour.

    Shifts that run past the end of the week wrap around to its start.
    """
    valid_incidents = incidents.dropna(subset=["area", "date_occ"]).filter(
        f"{read_clock_time('time_occ')} IS NOT NULL"
    )
    hourly_counts = (
        count_by(
            valid_incidents,
            "area",
            slot="24 * weekday(date_occ) + int(left(time_occ, 2))",
        )
        .groupBy("area")
        .agg(
            *to_aliased_columns(
                week="map_from_entries(collect_list(struct(slot, incidents)))"
            )
        )
    )
    shift_hour_exprs = [
        f"coalesce(try_element_at(week, (slot + {offset}) % {HOURS_PER_WEEK}), 0)"
        for offset in range(shift_hours)
    ]
    return hourly_counts.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot"
    ).select(
        "area",
        *to_aliased_columns(
            weekday="int(slot DIV 24 + 1)",
            hour="slot % 24",
            incidents=shift_hour_exprs[0],
            shift_incidents=" + ".join(shift_hour_exprs),
        ),
    )


def find_spikes(
    incidents: DataFrame,
    factor: int = 3,
    baseline_days: int = 28,
    min_incidents: int = 4,
) -> DataFrame:
    """Find days when an area reached ``factor`` times its mean over the prior ``baseline_days``."""
    valid_incidents = incidents.dropna(subset=["area", "date_occ"])
    counts = checkpoint(count_by(valid_incidents, "area", occurred_date="date_occ"))
    first_day = counts.selectExpr("min(occurred_date)").scalar()
    baseline_window = (
        "PARTITION BY area ORDER BY unix_date(occurred_date) "
        f"RANGE BETWEEN {baseline_days:d} PRECEDING AND 1 PRECEDING"
    )
    return (
        counts.select(
            "*",
            first_day.alias("first_day"),
            *to_aliased_columns(
                prior_incidents=f"coalesce(sum(incidents) OVER ({baseline_window}), 0)"
            ),
        )
        .filter(f"datediff(occurred_date, first_day) >= {baseline_days}")
        .filter(f"incidents >= {min_incidents}")
        .filter(f"{baseline_days} * incidents >= {factor} * prior_incidents")
        .selectExpr(
            "* EXCEPT (first_day)",
            f"try_divide({baseline_days} * incidents, prior_incidents) AS ratio",
        )
    )


def monthly_area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly report counts per area with year-over-year ratios and trailing totals."""
    return compute_monthly_trends(
        DataFolder(spark, data_dir).incidents("area", "date_rptd")
    )


def weekday_hour_counts(
    spark: SparkSession, data_dir: str, shift_hours: int = 8
) -> DataFrame:
    """Count incidents per area for all 168 hours of the week and for full shifts."""
    incidents = DataFolder(spark, data_dir).incidents("area", "date_occ", "time_occ")
    return count_week_hours(incidents, shift_hours)


def daily_area_spikes(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Flag days when an area's incident count was several times its trailing mean."""
    return find_spikes(
        DataFolder(spark, data_dir).incidents("area", "date_occ"), factor
    )
