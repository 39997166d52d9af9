"""Incident coverage analysis for existing stations.

Incidents are pre-aggregated by location, so each distance is computed once per location.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.functions.codes import is_firearm
from beatbook.functions.geodesy import position
from beatbook.operators.frames import count_by
from beatbook.operators.joins import join_lookup
from beatbook.operators.lookups import POINT_COLUMNS, join_assigned_stations
from beatbook.operators.nearest import join_every_station, rank_nearest_stations
from beatbook.operators.ordering import with_window_columns
from beatbook.operators.proximity import join_within_radius, with_position
from beatbook.operators.ranking import top_n_per_group, value_at_percentile
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import checkpoint, truncate_lineage


def rank_stations_per_place(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Rank all stations by distance for each incident location."""
    rank_expr = (
        "row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, station_id)"
    )
    pairs = join_every_station(count_by(incidents, *POINT_COLUMNS), stations, "float")
    return pairs.select(
        *POINT_COLUMNS,
        "station_id",
        "incidents",
        "distance_km",
        *to_aliased_columns(rank=rank_expr),
    )


def compare_assigned_with_nearest(
    incidents: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute incident counts and mean distances by assigned division and nearest division.

    Each incident is assigned to the closest station serving its area. That station also counts as
    the nearest unless another is strictly closer.
    """
    pairs = join_assigned_stations(
        count_by(incidents, "area", *POINT_COLUMNS), stations
    )
    assigned = top_n_per_group(
        pairs, ["area", *POINT_COLUMNS], "distance_km, station_id", 1
    ).selectExpr(
        "area",
        *POINT_COLUMNS,
        "incidents",
        "division AS assigned_division",
        "distance_km AS own_km",
    )
    nearest_division_expr = "IF(distance_km < own_km, division, assigned_division)"
    return (
        rank_nearest_stations(assigned, stations, 1, "float")
        .groupBy(
            "assigned_division",
            *to_aliased_columns(nearest_division=nearest_division_expr),
        )
        .agg(
            *to_aliased_columns(
                incidents="sum(incidents)",
                assigned_km=_weighted_mean_expr("own_km"),
                nearest_km=_weighted_mean_expr("distance_km"),
            )
        )
    )


def count_coverage_by_radius(
    incidents: DataFrame, stations: DataFrame, radii_km: Sequence[int] = (1, 2, 5)
) -> DataFrame:
    """Count covered and exclusively covered incidents for each station and radius."""
    radius_expr = f"explode(array({', '.join(f'{radius:d}' for radius in radii_km)})) AS radius_km"
    location_counts = incidents.groupBy(*POINT_COLUMNS).agg(
        *to_aliased_columns(
            incidents="count(*)", firearm_incidents=f"count_if({is_firearm()})"
        )
    )
    station_positions = stations.select(
        "station_id",
        *to_aliased_columns(other_position=position("station_lat", "station_lon")),
    )
    count_exprs = {
        "incidents": "sum(incidents)",
        "firearm_incidents": "sum(firearm_incidents)",
        "sole_incidents": "sum(IF(stations_in_reach = 1, incidents, 0))",
    }
    coverage = (
        join_within_radius(
            with_position(location_counts), station_positions, max(radii_km)
        )
        .selectExpr("*", radius_expr)
        .filter("distance_km <= radius_km")
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY lat, lon, radius_km) AS stations_in_reach"
        )
        .groupBy("station_id", "radius_km")
        .agg(*to_aliased_columns(**count_exprs))
    )
    station_radii = stations.selectExpr("station_id", radius_expr, "division")
    return station_radii.join(coverage, ["station_id", "radius_km"], "left").fillna(
        0, list(count_exprs)
    )


def assess_closures(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Count incidents by nearest station, with distances to it and to the second-nearest station."""
    second_km_expr = (
        "lead(distance_km) OVER (PARTITION BY lat, lon, incidents ORDER BY rank)"
    )
    closure_impact = (
        rank_nearest_stations(count_by(incidents, *POINT_COLUMNS), stations, 2, "float")
        .select("*", *to_aliased_columns(second_km=second_km_expr))
        .filter("rank = 1")
        .groupBy("station_id")
        .agg(
            *to_aliased_columns(
                incidents="sum(incidents)",
                current_km=_weighted_mean_expr("distance_km"),
                fallback_km=_weighted_mean_expr("second_km"),
                worst_fallback_km="double(max(second_km))",
            )
        )
    )
    all_stations = stations.select("station_id", "division")
    return all_stations.join(closure_impact, "station_id", "left").fillna(
        {"incidents": 0}
    )


def compute_distance_percentiles(
    incidents: DataFrame, stations: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact, non-interpolated percentiles of assigned-station distance per division."""
    histogram = checkpoint(
        join_assigned_stations(incidents, stations)
        .groupBy(*to_aliased_columns(key="struct(division)", km="double(distance_km)"))
        .agg(*to_aliased_columns(pairs="count(*)"))
    )
    totals = truncate_lineage(
        histogram.groupBy("key").agg(*to_aliased_columns(total_crimes="sum(pairs)"))
    )
    cumulative = with_window_columns(
        histogram, ["key"], ["km"], {"through": ("sum", "pairs")}
    )
    percentile_exprs = {
        f"p{p}_km": value_at_percentile("km", p, "through", "total_crimes")
        for p in percentiles
    }
    return (
        join_lookup(cumulative, totals, ["key"])
        .groupBy("key.division", "total_crimes")
        .agg(*to_aliased_columns(**percentile_exprs, max_km="max(km)"))
    )


def _weighted_mean_expr(distance_column: str) -> str:
    return f"sum(double({distance_column}) * incidents) / sum(incidents)"


def place_station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by distance as primary and backup responders per firearm incident location."""
    data = DataFolder(spark, data_dir)
    return rank_stations_per_place(data.firearm_incidents(), data.located_stations())


def assigned_versus_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how nearest-station assignment would move firearm incidents between divisions."""
    data = DataFolder(spark, data_dir)
    return compare_assigned_with_nearest(
        data.firearm_incidents("area"), data.located_stations()
    )


def station_coverage_rings(
    spark: SparkSession, data_dir: str, radii_km: Sequence[int] = (1, 2, 5)
) -> DataFrame:
    """Count the incidents within each radius of a station, and those it covers exclusively."""
    data = DataFolder(spark, data_dir)
    incidents = data.located_incidents("weapon_used_cd")
    return count_coverage_by_radius(incidents, data.located_stations(), radii_km)


def station_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each closure would increase firearm incidents' distance to the nearest station."""
    data = DataFolder(spark, data_dir)
    return assess_closures(data.firearm_incidents(), data.located_stations())


def distance_percentiles_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail distances from firearm incidents to their assigned station."""
    data = DataFolder(spark, data_dir)
    return compute_distance_percentiles(
        data.firearm_incidents("area"), data.located_stations()
    )
