"""Forecast monthly report counts per area using a linear trend with multiplicative seasonality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import double, to_aliased_columns
from beatbook.operators.frames import fill_missing_counts
from beatbook.plans.trends.areas import count_area_months
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import (
    checkpoint,
    overwrite_table,
    create_scratch_dir,
    truncate_lineage,
)

# Candidate discount factors: a month's weight is multiplied by the factor for each year of age.
DISCOUNTS = (0.9, 0.8, 0.65, 0.5)
BACKTEST_YEARS = 3
# Prior strengths for shrinkage towards no seasonality (in incidents) and zero slope (in years^2).
SEASON_PRIOR = 20
TREND_PRIOR = 10
# Expected relative variation in a count beyond Poisson noise, and the number of standard
# deviations at which the Welsch loss saturates.
TYPICAL_VARIATION = 0.25
OUTLIER_SCALE = 5

_TREND_EXPR = "greatest(level + slope * t, 0)"


def forecast_months(incidents: DataFrame, year: int) -> DataFrame:
    """Return ``forecast``, ``actual`` and ``last_year`` counts per area and month of ``year``.

    Trains on every month from the first report to the start of ``year``, filling missing months
    with 0. Seasonal factors are pooled across areas because a single area's counts are too noisy.
    A linear trend is then fitted to each area's seasonally adjusted counts, down-weighting older
    months by the discount factor that performs best in a backtest on recent years.
    """
    year_start = f"make_date({year:d}, 1, 1)"
    counts = checkpoint(count_area_months(incidents))
    train_df = counts.filter(f"month_start < {year_start}")
    calendar = (
        f"sequence(min(month_start), add_months({year_start}, -1), INTERVAL 1 MONTH)"
    )
    filled_counts = fill_missing_counts(
        train_df, ["area"], "month_start", train_df.selectExpr(calendar).scalar()
    )
    time_columns = to_aliased_columns(
        month="month(month_start)", t=f"months_between(month_start, {year_start}) / 12"
    )
    history = checkpoint(
        _with_loss_weights(filled_counts.select("area", "incidents", *time_columns))
    )

    initial_trends = _fit_linear_trends(history, double(DISCOUNTS[0]))
    observed_sum, expected_sum = (
        f"(sum(trust * {expr}) + {SEASON_PRIOR})" for expr in ("incidents", _TREND_EXPR)
    )
    by_month = history.join(initial_trends, "area").groupBy("month")
    seasonal_factors = truncate_lineage(
        by_month.agg(*to_aliased_columns(season=f"{observed_sum} / {expected_sum}"))
    )
    # Seasonally adjusted counts are noisier in low-season months, so down-weight them.
    adjusted_counts = history.join(seasonal_factors, "month").selectExpr(
        "area", "t", "incidents / season AS incidents", "trust * season AS trust"
    )
    trends = _fit_linear_trends(
        adjusted_counts, double(_select_best_discount(adjusted_counts))
    )

    actuals = counts.groupBy(
        "area", *to_aliased_columns(month="month(month_start)")
    ).agg(
        *to_aliased_columns(
            actual=f"sum(IF(year(month_start) = {year}, incidents, 0))",
            last_year=f"sum(IF(year(month_start) = {year - 1}, incidents, 0))",
        )
    )
    return (
        trends.selectExpr("*", "explode(sequence(1, 12)) AS month")
        .selectExpr("*", "(month - 1) / 12 AS t")
        .join(seasonal_factors, "month", "left")
        .join(actuals, ["area", "month"], "left")
        .fillna({"actual": 0, "last_year": 0, "season": 1.0})
        .select(
            "area",
            "month",
            "actual",
            "last_year",
            *to_aliased_columns(forecast=f"{_TREND_EXPR} * season"),
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and a seasonal naive (last year) baseline."""
    return forecasts.agg(
        *to_aliased_columns(
            model_error="sum(abs(forecast - actual))",
            baseline_error="double(sum(abs(last_year - actual)))",
        )
    )


def _with_loss_weights(history: DataFrame) -> DataFrame:
    """Add ``trust``, the least-squares weight corresponding to the robust Welsch loss.

    Each count is compared with the recency-weighted median for its calendar month, at both area and
    city level. Months that are low every year keep their full weight, while outliers such as a
    repeatedly delivered batch or the empty months after a mistyped year get almost none.
    """
    recency_weight = f"bigint(1000 * pow({double(DISCOUNTS[2])}, -t))"

    def squared_deviation_expr(column: str) -> str:
        smoothed_median = f"(percentile({column}, 0.5, {recency_weight}) OVER (PARTITION BY area, month) + 3)"
        variance = f"1 / {smoothed_median} + {double(TYPICAL_VARIATION**2)}"
        return f"pow(ln(({column} + 3) / {smoothed_median}), 2) / ({variance})"

    max_squared_deviation = f"greatest({squared_deviation_expr('incidents')}, {squared_deviation_expr('city')})"
    return history.selectExpr(
        "*", "sum(incidents) OVER (PARTITION BY t) AS city"
    ).select(
        *history.columns,
        *to_aliased_columns(
            trust=f"exp(-{max_squared_deviation} / {OUTLIER_SCALE**2})"
        ),
    )


def _select_best_discount(history: DataFrame) -> float:
    """Return the discount factor with the lowest error in a yearly rolling-origin backtest."""
    folds = history.selectExpr(
        "*", f"explode(sequence(-{BACKTEST_YEARS}, -1)) AS origin"
    )
    discounts = f"array({', '.join(map(double, DISCOUNTS))})"
    train_df = folds.filter("t < origin").selectExpr(
        "*", f"explode({discounts}) AS discount"
    )
    errors = (
        _fit_linear_trends(train_df, "discount", by=["origin", "discount"])
        .join(folds.filter("floor(t) = origin"), ["area", "origin"])
        .groupBy("discount")
        .agg(
            *to_aliased_columns(
                error=f"round(sum(trust * abs({_TREND_EXPR} - incidents)), 3)"
            )
        )
    )
    best = errors.orderBy("error", "discount").first()
    return best.discount if best else DISCOUNTS[0]


def _fit_linear_trends(
    history: DataFrame, discount: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit each area's ``level`` (intercept at t = 0) and ``slope`` by discounted least squares."""
    mean_t = "sum(weight * t) / sum(weight)"
    mean_count = "sum(weight * incidents) / sum(weight)"
    sum_cross_products = f"sum(weight * t * incidents) - sum(weight * t) * {mean_count}"
    sum_squares = f"sum(weight * t * t) - sum(weight * t) * {mean_t}"
    slope = f"({sum_cross_products}) / ({sum_squares} + {TREND_PRIOR})"
    return (
        history.selectExpr(
            "*", f"greatest(trust * pow({discount}, -t), 1e-30) AS weight"
        )
        .groupBy("area", *by)
        .agg(
            *to_aliased_columns(level=f"{mean_count} - {slope} * {mean_t}", slope=slope)
        )
    )


def forecast_area_months(
    spark: SparkSession, data_dir: str, year: int = 2023, out_dir: str | None = None
) -> DataFrame:
    """Forecast a year's monthly reports per area; write the ``forecast`` and ``errors`` tables."""
    incidents = DataFolder(spark, data_dir).incidents("area", "date_rptd")
    out_dir = out_dir or create_scratch_dir(spark, "forecast")
    forecasts = overwrite_table(forecast_months(incidents, year), f"{out_dir}/forecast")
    overwrite_table(compute_forecast_errors(forecasts), f"{out_dir}/errors")
    return forecasts
