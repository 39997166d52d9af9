"""Single-pass estimates of the most frequent places (heavy hitters) and distance quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import double, to_aliased_columns
from beatbook.operators.nearest import with_nearest_distance
from beatbook.operators.sketches import aggregate_sketches
from beatbook.sources.folder import DataFolder

# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
QUANTILE_SKETCH_SIZE = 3200


def estimate_distance_quantiles(
    incidents: DataFrame, stations: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the distance to the nearest station for each report year."""
    probabilities = ", ".join(double(percentile / 100) for percentile in percentiles)
    distances = with_nearest_distance(
        incidents.filter("date_rptd IS NOT NULL"), stations
    )
    kll_aggs = (
        f"kll_sketch_agg_double(distance_km, {QUANTILE_SKETCH_SIZE})",
        f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})",
    )
    quantiles_expr = f"kll_sketch_get_quantile_double(sketch, array({probabilities}))"
    return (
        aggregate_sketches(distances, {"year": "year(date_rptd)"}, sketch=kll_aggs)
        .select(
            "*",
            *to_aliased_columns(
                pct=f"array({', '.join(map(str, percentiles))})", km=quantiles_expr
            ),
        )
        .selectExpr("year", "incidents", "inline(arrays_zip(pct, km))")
        .selectExpr("year", "pct", "incidents", "km AS distance_km")
    )


def estimate_busiest_places(incidents: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find all places with at least ``1 / one_in`` of the incidents, and none with under half that.

    The frequent-items sketch never undercounts. It tracks enough items to keep the overcount below
    half the threshold, regardless of input order.
    """
    max_items_tracked = 12 * one_in
    top_k_aggs = (
        f"approx_top_k_accumulate(concat(lat, ' ', lon), {max_items_tracked})",
        f"approx_top_k_combine(sketch, {max_items_tracked})",
    )
    # Group by a constant, because a global aggregate fails on a partition without sketches.
    summary = aggregate_sketches(incidents, {"everything": "true"}, sketch=top_k_aggs)
    top_items_expr = f"inline(approx_top_k_estimate(sketch, {2 * one_in}))"
    return (
        summary.selectExpr("incidents AS total", top_items_expr)
        .filter(f"count * {one_in} >= total")
        .select(
            *to_aliased_columns(
                lat="double(substring_index(item, ' ', 1))",
                lon="double(substring_index(item, ' ', -1))",
                incidents="count",
                total="total",
            )
        )
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly median and upper percentiles of the distance to the nearest station."""
    data = DataFolder(spark, data_dir)
    return estimate_distance_quantiles(
        data.located_incidents("date_rptd"), data.located_stations()
    )


def approx_busiest_places(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find places that account for at least a given share of incidents, with estimated counts."""
    return estimate_busiest_places(
        DataFolder(spark, data_dir).located_incidents(), one_in
    )
