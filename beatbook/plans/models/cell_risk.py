"""Forecast next week's incidents per grid cell using a self-exciting model with weekly time steps.

A cell's expected count is a weighted sum of its long-run rate and the recent incident counts in the
cell and its neighbours (based on Mohler et al., 2011). The weights of the recent terms estimate how
many additional incidents each incident triggers.
"""

from collections.abc import Iterable
from datetime import date
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import double, to_aliased_columns
from beatbook.functions.grid import cell_centre, grid_cell_columns
from beatbook.operators.frames import count_by
from beatbook.operators.joins import join_lookup
from beatbook.plans.hotspots.cells import CELL_KEY, explode_to_neighbours
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import (
    materialize,
    overwrite_table,
    create_scratch_dir,
    truncate_lineage,
)

TEST_WEEKS = 13
RECENT_WEEKS = 4
YEAR_WEEKS = 52

BACKGROUND_TERMS = ("base", "long_run", "own_last_year")
# Each term is a rolling sum of own or neighbouring incidents: (column, max lag, min lag) in weeks.
RECENT_TERMS = {
    "own_last_week": ("own", 1, 1),
    "own_last_month": ("own", RECENT_WEEKS, 2),
    "nearby_last_week": ("nearby", 1, 1),
    "nearby_last_month": ("nearby", RECENT_WEEKS, 2),
}
TERMS = (*BACKGROUND_TERMS, *RECENT_TERMS)

# Inverse-variance weighting: a count's variance is roughly its mean, so errors are down-weighted
# in cells with a high long-run rate or a recent surge.
_ERROR_WEIGHT_EXPR = (
    "1 / (greatest(long_run, (own_last_week + own_last_month) / 16) + 0.05D)"
)


def compute_city_weekly_rates(weekly_counts: DataFrame) -> DataFrame:
    """Compute the citywide running total ``so_far`` and trailing 52-week mean ``rate`` per week.

    Weeks with no incidents in them or in the preceding year are omitted, since all their terms are
    zero and affect no sum. This keeps a mistyped year from adding many rows to the calendar.
    """
    window_prefix = "ORDER BY weeks_ago DESC ROWS BETWEEN"
    week_offsets = f"explode(sequence(0, least(weeks_ago, {YEAR_WEEKS}))) AS later"
    return (
        weekly_counts.groupBy("weeks_ago")
        .agg(*to_aliased_columns(incidents="sum(incidents)"))
        .selectExpr("*", week_offsets)
        .groupBy(*to_aliased_columns(weeks_ago="weeks_ago - later"))
        .agg(*to_aliased_columns(city="sum(IF(later = 0, incidents, 0))"))
        .selectExpr(
            "weeks_ago",
            f"sum(city) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far",
            f"avg(city) OVER ({window_prefix} {YEAR_WEEKS} PRECEDING AND 1 PRECEDING) AS rate",
        )
    )


def build_weekly_terms(daily_counts: DataFrame, as_of: date) -> DataFrame:
    """Build the incident count (``own``) and lagged model terms per cell and ``weeks_ago``.

    Week 1 ends on ``as_of`` and week 0 is the forecast week. ``long_run`` is the cell's share of
    all earlier incidents multiplied by the citywide rate as of that week.
    """
    weekly_counts = materialize(
        daily_counts.filter(f"day <= DATE'{as_of}'")
        .groupBy(
            *CELL_KEY,
            *to_aliased_columns(
                weeks_ago=f"int(datediff(DATE'{as_of}', day) DIV 7 + 1)"
            ),
        )
        .agg(*to_aliased_columns(incidents="sum(incidents)"))
    )
    counts = (
        explode_to_neighbours(weekly_counts)
        .groupBy(*CELL_KEY, "weeks_ago")
        .agg(
            *to_aliased_columns(
                own="sum(IF(is_own, incidents, 0))",
                nearby="sum(IF(is_own, 0, incidents))",
            )
        )
    )
    city_rates = truncate_lineage(compute_city_weekly_rates(weekly_counts))
    cells = weekly_counts.select(*CELL_KEY).distinct()
    calendar = cells.withColumn(
        "weeks", city_rates.selectExpr("collect_list(weeks_ago)").scalar()
    )
    calendar = calendar.selectExpr(*CELL_KEY, "explode(weeks) AS weeks_ago")

    cell_window = "PARTITION BY cell_y, cell_x ORDER BY weeks_ago DESC"
    running_totals = {
        f"{name}_total": f"sum({name}) OVER ({cell_window})"
        for name in ("own", "nearby")
    }

    def lagged_sum_expr(column: str, max_lag: int | None, min_lag: int) -> str:
        lagged_total = f"lag({column}_total, {min_lag}, 0) OVER ({cell_window})"
        return (
            f"{lagged_total} - {lagged_sum_expr(column, None, max_lag + 1)}"
            if max_lag
            else lagged_total
        )

    lag_specs = {**RECENT_TERMS, "own_last_year": ("own", YEAR_WEEKS, RECENT_WEEKS + 1)}
    rolling_sums = {name: lagged_sum_expr(*spec) for name, spec in lag_specs.items()}
    history = (
        calendar.join(counts, [*CELL_KEY, "weeks_ago"], "left")
        .fillna(0, ["own", "nearby"])
        .select("*", *to_aliased_columns(**running_totals))
        .select(
            *CELL_KEY,
            "weeks_ago",
            "own",
            *to_aliased_columns(
                earlier=lagged_sum_expr("own", None, 1), **rolling_sums
            ),
        )
    )
    rate_columns = to_aliased_columns(
        base="coalesce(rate, 0)", long_run="coalesce(rate * earlier / so_far, 0)"
    )
    terms = join_lookup(history, city_rates, ["weeks_ago"])
    return terms.select(*CELL_KEY, "weeks_ago", "own", *rate_columns, *rolling_sums)


def sum_products(terms: DataFrame) -> dict[bool, np.ndarray]:
    """Compute weighted cross-products ``[X'WX | X'Wy]`` for test (True) and train (False) weeks."""
    columns = (*TERMS, "own")
    products = ", ".join(
        f"sum({_ERROR_WEIGHT_EXPR} * {a} * {b})" for a in TERMS for b in columns
    )
    by_split = terms.filter("weeks_ago > 0").groupBy(
        *to_aliased_columns(is_test=f"weeks_ago <= {TEST_WEEKS}")
    )
    sums_by_split = dict(
        by_split.agg(*to_aliased_columns(sums=f"array({products})")).collect()
    )
    shape = len(TERMS), len(columns)
    return {
        is_test: np.resize(sums_by_split.get(is_test, 0.0), shape)
        for is_test in (False, True)
    }


def fit_weights(cross_products: np.ndarray) -> dict[str, float]:
    """Fit term weights from the cross-products using non-negative weighted least squares."""
    scales = np.sqrt(np.diag(cross_products)) + 1e-30
    gram = cross_products[:, :-1] / np.outer(scales, scales)
    moments = cross_products[:, -1] / scales

    # There are few enough terms to search every subset of non-zero weights exhaustively.
    best_gain, best_weights = 0.0, {"long_run": 1.0}
    for size in range(1, len(TERMS) + 1):
        for subset in map(list, combinations(range(len(TERMS)), size)):
            weights = np.linalg.lstsq(gram[np.ix_(subset, subset)], moments[subset])[0]
            if (weights >= 0).all() and weights @ moments[subset] > best_gain:
                best_gain = weights @ moments[subset]
                best_weights = {
                    TERMS[i]: float(w / scales[i]) for i, w in zip(subset, weights)
                }
    return {term: best_weights.get(term, 0.0) for term in TERMS}


def forecast_risk(
    incidents: DataFrame, as_of: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the risk map for the week after ``as_of`` and the fitted model.

    ``as_of`` defaults to the latest incident date. The map covers every cell with an incident by
    that date, and the weights are fitted on all weeks up to it. The model row also includes the
    holdout error of a fit that excludes the last ``TEST_WEEKS`` weeks, and the baseline error from
    using only the long-run rate.
    """
    dated_incidents = incidents.filter("date_occ IS NOT NULL")
    daily_counts = materialize(
        count_by(dated_incidents, **grid_cell_columns(), day="date_occ")
    )
    as_of = as_of or daily_counts.selectExpr("max(day)").first()[0] or date.min
    terms = materialize(build_weekly_terms(daily_counts, as_of))
    cross_products = sum_products(terms)
    weights = fit_weights(cross_products[False] + cross_products[True])
    train_weights = fit_weights(cross_products[False])
    risk_map = terms.filter("weeks_ago = 0").select(
        *CELL_KEY,
        *to_aliased_columns(
            lat=cell_centre("cell_y"),
            lon=cell_centre("cell_x"),
            week_start=f"date_add(DATE'{as_of}', 1)",
            background=_weighted_sum_expr(weights, BACKGROUND_TERMS),
            triggered=_weighted_sum_expr(weights, RECENT_TERMS),
            expected_incidents=_weighted_sum_expr(weights, TERMS),
        ),
    )
    model = terms.filter(f"weeks_ago BETWEEN 1 AND {TEST_WEEKS}").agg(
        *to_aliased_columns(
            **{f"{term}_weight": double(weight) for term, weight in weights.items()},
            model_error=f"avg({_ERROR_WEIGHT_EXPR} * pow(own - {_weighted_sum_expr(train_weights, TERMS)}, 2))",
            baseline_error=f"avg({_ERROR_WEIGHT_EXPR} * pow(own - long_run, 2))",
        )
    )
    return risk_map, model


def _weighted_sum_expr(weights: dict[str, float], terms: Iterable[str]) -> str:
    return "(" + " + ".join(f"{double(weights[term])} * {term}" for term in terms) + ")"


def forecast_cell_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast next week's incidents per grid cell and save the model with its test error.

    The forecast week starts the day after ``as_of``, which defaults to the latest incident date.
    """
    incidents = DataFolder(spark, data_dir).located_incidents("date_occ")
    risk_map, model = forecast_risk(incidents, as_of)
    overwrite_table(model, model_dir or create_scratch_dir(spark, "risk-model"))
    return risk_map
