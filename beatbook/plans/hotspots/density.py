"""Density-based clustering (DBSCAN) of places, weighted by incident count."""

import math

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.operators.cell_pairs import find_points_with_neighbours
from beatbook.operators.frames import count_by, repartition_across_cores
from beatbook.operators.joins import join_lookup
from beatbook.operators.lookups import POINT_COLUMNS
from beatbook.operators.proximity import cluster_within_radius, with_position
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import materialize

MIN_CORE_INCIDENTS = 4


def cluster_by_density(
    incidents: DataFrame, radius_km: float = 0.1, one_in: int = 5000
) -> DataFrame:
    """Classify each place as a ``core``, ``border`` or ``noise`` point, and label its cluster.

    A core point has at least ``1 / one_in`` of all incidents, and no fewer than
    ``MIN_CORE_INCIDENTS``, within ``radius_km``. Core points within that radius of each other share
    a cluster, labelled with their smallest ``(lat, lon)``. A border point takes the smallest label
    within its radius and never connects clusters.
    """
    places = materialize(
        with_position(
            repartition_across_cores(
                count_by(incidents, *POINT_COLUMNS), *POINT_COLUMNS
            )
        )
    )
    total_incidents = places.selectExpr("coalesce(sum(incidents), 0)").first()[0]
    min_weight = max(MIN_CORE_INCIDENTS, math.ceil(total_incidents / one_in))

    places = places.selectExpr("*", "incidents AS weight")
    core_positions = materialize(
        find_points_with_neighbours(places, places, radius_km, min_weight)
    )
    core_points = materialize(
        cluster_within_radius(
            places.join(core_positions, "position", "left_semi"), radius_km
        )
    )
    cluster_labels = core_points.groupBy("cluster").agg(
        *to_aliased_columns(name="min(struct(lat, lon))")
    )
    core_points = materialize(join_lookup(core_points, cluster_labels, ["cluster"]))

    non_core_points = places.join(core_positions, "position", "left_anti")
    border_groups = find_points_with_neighbours(
        non_core_points, core_points, radius_km, 1, by=["name"]
    ).groupBy("position")
    non_core_points = non_core_points.join(
        border_groups.agg(*to_aliased_columns(name="min(name)")), "position", "left"
    )

    cluster_columns = ("name.lat AS cluster_lat", "name.lon AS cluster_lon")
    return core_points.selectExpr(
        *POINT_COLUMNS, "incidents", "'core' AS kind", *cluster_columns
    ).union(
        non_core_points.selectExpr(
            *POINT_COLUMNS,
            "incidents",
            "IF(name IS NULL, 'noise', 'border')",
            *cluster_columns
        )
    )


def firearm_density_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = 0.1, one_in: int = 5000
) -> DataFrame:
    """Find dense firearm incident clusters of any shape, and label isolated places as noise."""
    return cluster_by_density(
        DataFolder(spark, data_dir).firearm_incidents(), radius_km, one_in
    )
