"""Streaming jobs over incoming reports."""

from functools import partial

from pyspark.sql import DataFrame

from beatbook.functions import to_aliased_columns
from beatbook.functions.codes import (
    day_part,
    has_descent,
    is_firearm,
    has_valid_coordinates,
    is_street,
)
from beatbook.operators.lookups import POINT_COLUMNS, get_geocodes_at_income_extremes
from beatbook.operators.nearest import find_nearest_candidates
from beatbook.plans.reports.descent import count_descents
from beatbook.plans.reports.months import count_months, rank_months
from beatbook.sources.batches import MergeTable
from beatbook.sources.schemas import cast_columns, select_typed_columns
from beatbook.sources.scratch import materialize, truncate_lineage
from beatbook.streaming.closest import closest_pair_changes
from beatbook.streaming.runner import (
    deduplicate_stream,
    run_append_stream,
    run_merge_stream,
    sum_by,
)


def stream_ingest(
    reports: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Cast incoming reports and append them to the curated table exactly once."""
    return run_append_stream("incidents", cast_columns(reports), out_dir, every)


def stream_top_months(
    reports: DataFrame, out_dir: str, months: int = 3, every: str | None = None
) -> DataFrame:
    """Maintain each year's top months by report count; the state is one count per month."""
    schema = "year int, month int, crime_total bigint, rank int"

    def rerank_months(df: DataFrame) -> DataFrame:
        # Counts increase monotonically, so a month's maximum count is also its latest.
        latest_df = df.groupBy("year", "month").agg(
            *to_aliased_columns(crime_total="max(crime_total)")
        )
        return rank_months(latest_df, months)

    table_dir = f"{out_dir}/top_months"
    ranking_table = MergeTable(
        reports.sparkSession, table_dir, schema, rerank_months, max_deltas=0
    )
    monthly_counts_df = count_months(select_typed_columns(reports, ["date_rptd"]))
    run_merge_stream(ranking_table, monthly_counts_df, out_dir, every)
    return ranking_table.read()


def stream_street_dayparts(
    reports: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain weekly counts of street reports per day part, deduplicating redelivered reports."""
    keys = ("week_start", "day_split")
    schema = "week_start date, day_split string, distinct_reports bigint"
    counts_table = MergeTable(
        reports.sparkSession, f"{out_dir}/street_weeks", schema, sum_by(*keys)
    )
    street_reports_df = (
        select_typed_columns(
            reports.filter(is_street()), ["dr_no", "date_occ", "time_occ"]
        )
        .filter("date_occ IS NOT NULL")
        .select(
            "dr_no",
            *to_aliased_columns(
                week_start="date_occ - weekday(date_occ)", day_split=day_part()
            ),
        )
    )
    new_reports_df = deduplicate_stream(street_reports_df).selectExpr(
        *keys, "1L AS distinct_reports"
    )
    run_merge_stream(counts_table, new_reports_df, out_dir, every)
    return counts_table.read()


def stream_descent_by_income(
    reports: DataFrame,
    geocodes: DataFrame,
    incomes: DataFrame,
    out_dir: str,
    zips: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Geocode reports and maintain yearly descent counts for the lowest and highest income ZIPs."""
    schema = "year int, income_end string, victim_descent string, crime_total bigint"
    merge_counts = sum_by("year", "income_end", "victim_descent")
    counts_table = MergeTable(
        reports.sparkSession, f"{out_dir}/descents", schema, merge_counts
    )
    income_extremes_df = materialize(
        get_geocodes_at_income_extremes(geocodes, incomes, zips)
    )
    victims_df = (
        select_typed_columns(
            reports.filter(has_descent()), ["date_rptd", *POINT_COLUMNS, "vict_descent"]
        )
        .filter("date_rptd IS NOT NULL")
        .selectExpr("*", "year(date_rptd) AS year")
    )
    count_yearly_descents = partial(
        count_descents, end_points=income_extremes_df, by=["year"]
    )
    run_merge_stream(counts_table, victims_df, out_dir, every, count_yearly_descents)
    return counts_table.read()


def stream_nearest_distance(
    reports: DataFrame, stations: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain the count and average distance of firearm reports by nearest station's division.

    A closer match supersedes the earlier pairs for its report number. The closest pairs are kept
    in keyed state, so each micro-batch updates only the report numbers it contains.
    """
    schema = "division string, average_distance double, total_crimes bigint, total_km decimal(38, 15)"
    table_dir = f"{out_dir}/figures"
    metrics_table = MergeTable(
        reports.sparkSession, table_dir, schema, _sum_metrics, max_deltas=0
    )
    incidents_df = select_typed_columns(
        reports.filter(is_firearm()), ["dr_no", *POINT_COLUMNS]
    ).filter(has_valid_coordinates())
    pairs_df = find_nearest_candidates(
        incidents_df, truncate_lineage(stations), sql_type="float"
    )
    # Sum distances as decimals so that retractions leave no rounding error.
    changes_df = closest_pair_changes(pairs_df).selectExpr(
        "division",
        "copies AS total_crimes",
        "distance_km::decimal(20, 15) * copies::decimal(15, 0) AS total_km",
    )
    run_merge_stream(metrics_table, changes_df, out_dir, every)
    return metrics_table.read().drop("total_km")


def _sum_metrics(figures: DataFrame) -> DataFrame:
    totals_df = figures.groupBy("division").agg(
        *to_aliased_columns(
            average_distance="try_divide(double(sum(total_km)), sum(total_crimes))",
            total_crimes="sum(total_crimes)",
            total_km="sum(total_km)",
        )
    )
    return totals_df.filter("total_crimes > 0")


def stream_place_episodes(
    reports: DataFrame, out_dir: str, quiet_days: int = 7, every: str | None = None
) -> DataFrame:
    """Sessionize each location's reports into episodes, split by gaps longer than ``quiet_days``.

    Only episodes that span more than one day are returned.
    """
    schema = (
        "lat double, lon double, first_date date, last_date date, "
        "incidents bigint, firearm_incidents bigint"
    )
    merge_episodes = partial(unite_episodes, quiet_days=quiet_days)
    episodes_table = MergeTable(
        reports.sparkSession, f"{out_dir}/episodes", schema, merge_episodes
    )
    single_day_episodes_df = (
        select_typed_columns(reports, [*POINT_COLUMNS, "date_occ", "weapon_used_cd"])
        .filter(f"{has_valid_coordinates()} AND date_occ IS NOT NULL")
        .select(
            *POINT_COLUMNS,
            *to_aliased_columns(
                first_date="date_occ",
                last_date="date_occ",
                incidents="1L",
                firearm_incidents=f"bigint({is_firearm()} IS TRUE)",
            ),
        )
    )
    run_merge_stream(episodes_table, single_day_episodes_df, out_dir, every)
    return episodes_table.read().filter("first_date < last_date")


def unite_episodes(episodes: DataFrame, quiet_days: int) -> DataFrame:
    """Merge episodes at the same location that overlap or are at most ``quiet_days`` apart.

    Identical date ranges are pre-aggregated, so even a hot location has about one row per day.
    """
    window_spec = "PARTITION BY lat, lon ORDER BY first_date, last_date"
    previous_end_expr = f"max(last_date) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sum_exprs = {
        "incidents": "sum(incidents)",
        "firearm_incidents": "sum(firearm_incidents)",
    }
    return (
        sum_by(*POINT_COLUMNS, "first_date", "last_date")(episodes)
        .selectExpr(
            "*",
            f"datediff(first_date, {previous_end_expr}) > {quiet_days:d} AS follows_a_gap",
        )
        .selectExpr("*", f"count_if(follows_a_gap) OVER ({window_spec}) AS episode")
        .groupBy(*POINT_COLUMNS, "episode")
        .agg(
            *to_aliased_columns(
                first_date="min(first_date)", last_date="max(last_date)", **sum_exprs
            )
        )
        .drop("episode")
    )
