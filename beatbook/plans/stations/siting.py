"""Station location optimisation."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from beatbook.functions import double, to_aliased_columns
from beatbook.functions.geodesy import position
from beatbook.functions.grid import cell_centre, grid_cell_columns
from beatbook.operators.frames import count_by, repartition_across_cores
from beatbook.operators.lookups import POINT_COLUMNS
from beatbook.operators.median_point import MAX_ITERATIONS, compute_geometric_medians
from beatbook.operators.nearest import with_cheapest_station
from beatbook.operators.proximity import join_within_radius, with_position
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import checkpoint, materialize, truncate_lineage

CANDIDATE_CELL_MICRODEGREES = 10_000

_SELECTED_SITES_SCHEMA = pa.schema(
    [
        ("pick", pa.int32()),
        ("cell_y", pa.int32()),
        ("cell_x", pa.int32()),
        ("newly_covered", pa.int64()),
        ("still_uncovered", pa.int64()),
    ]
)


def move_stations_to_centroids(
    incidents: DataFrame, stations: DataFrame, steps: int = 10
) -> DataFrame:
    """Run k-means (Lloyd's algorithm) with the station locations as initial centroids.

    Distances use an equirectangular projection at the stations' mean latitude. Each iteration moves
    every centroid to the mean of its nearest incidents, or leaves it unchanged if it has none. The
    ``incidents`` output column holds the cluster sizes from the last iteration.
    """
    location_counts = checkpoint(
        repartition_across_cores(count_by(incidents, *POINT_COLUMNS), *POINT_COLUMNS)
    )
    centroids = truncate_lineage(
        stations.selectExpr(
            "station_id",
            "station_lat AS new_lat",
            "station_lon AS new_lon",
            "0L AS incidents",
        )
    )
    mean_lat = centroids.selectExpr("coalesce(avg(new_lat), 0)").first()[0]
    lon_scale = double(math.cos(math.radians(mean_lat)))
    squared_distance_expr = (
        f"pow(lat - station.new_lat, 2) + pow({lon_scale} * (lon - station.new_lon), 2)"
    )
    # Each centroid is added to its own cluster with zero weight, so empty clusters keep their position.
    mean_exprs = {
        f"new_{axis}": f"coalesce(try_divide(sum({axis} * incidents), sum(incidents)), max({axis}))"
        for axis in POINT_COLUMNS
    }
    for _ in range(steps):
        assignments = with_cheapest_station(
            location_counts, centroids, squared_distance_expr
        ).union(centroids.selectExpr("new_lat", "new_lon", "0L", "station_id"))
        updated = assignments.groupBy("station_id").agg(
            *to_aliased_columns(**mean_exprs, incidents="sum(incidents)")
        )
        centroids = truncate_lineage(updated).filter("station_id IS NOT NULL")
    return stations.select("station_id", "division").join(centroids, "station_id")


def choose_sites(
    incidents: DataFrame,
    stations: DataFrame,
    max_sites: int = 5,
    radius_km: float = 2.0,
) -> DataFrame:
    """Select grid cell centres as new sites by greedy maximum coverage of uncovered incidents.

    Locations covered by the same set of candidates are aggregated, so the table scanned in each
    iteration scales with the geographic extent rather than the number of incidents.
    """
    location_counts = materialize(with_position(count_by(incidents, *POINT_COLUMNS)))
    station_positions = stations.select(
        *to_aliased_columns(other_position=position("station_lat", "station_lon"))
    )
    covered = join_within_radius(location_counts, station_positions, radius_km)
    uncovered = checkpoint(
        location_counts.join(
            covered.select(*POINT_COLUMNS), list(POINT_COLUMNS), "left_anti"
        )
    )

    centre_exprs = (
        cell_centre(axis, CANDIDATE_CELL_MICRODEGREES) for axis in ("cell_y", "cell_x")
    )
    candidates = (
        location_counts.select(
            *to_aliased_columns(**grid_cell_columns(CANDIDATE_CELL_MICRODEGREES))
        )
        .distinct()
        .select("*", *to_aliased_columns(other_position=position(*centre_exprs)))
    )
    demand = checkpoint(
        join_within_radius(uncovered, candidates, radius_km)
        .groupBy(*POINT_COLUMNS, "incidents")
        .agg(
            *to_aliased_columns(
                in_reach="sort_array(collect_list(struct(cell_y, cell_x)))"
            )
        )
        .groupBy("in_reach")
        .agg(*to_aliased_columns(incidents="sum(incidents)"))
    )

    selected_sites = []
    uncovered_count = uncovered.selectExpr("sum(incidents)").first()[0]
    for rank in range(1, max_sites + 1):
        gains = demand.selectExpr("inline(in_reach)", "incidents").groupBy(
            "cell_y", "cell_x"
        )
        gains = gains.agg(*to_aliased_columns(newly_covered="sum(incidents)"))
        best_site = gains.orderBy(desc("newly_covered"), "cell_y", "cell_x").first()
        if best_site is None:
            break
        uncovered_count -= best_site.newly_covered
        selected_sites.append(
            {"pick": rank, **best_site.asDict(), "still_uncovered": uncovered_count}
        )
        is_selected = (
            f"site.cell_y = {best_site.cell_y} AND site.cell_x = {best_site.cell_x}"
        )
        demand = demand.filter(f"NOT exists(in_reach, site -> {is_selected})")
    return incidents.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected_sites, _SELECTED_SITES_SCHEMA)
    )


def relocate_stations(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Iteratively move each station to the centroid of the firearm incidents nearest to it."""
    data = DataFolder(spark, data_dir)
    return move_stations_to_centroids(
        data.firearm_incidents(), data.located_stations(), steps
    )


def area_median_point(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.001,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Find the point minimising mean distance to each area's firearm incidents (geometric median)."""
    incidents = (
        DataFolder(spark, data_dir).firearm_incidents("area").filter("area IS NOT NULL")
    )
    return compute_geometric_medians(
        count_by(incidents, "area", *POINT_COLUMNS), "area", tolerance, max_passes
    )


def choose_new_station_sites(
    spark: SparkSession, data_dir: str, sites: int = 5, radius_km: float = 2.0
) -> DataFrame:
    """Greedily select new station sites that cover the most uncovered firearm incidents."""
    data = DataFolder(spark, data_dir)
    return choose_sites(
        data.firearm_incidents(), data.located_stations(), sites, radius_km
    )
