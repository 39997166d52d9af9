"""Redraw station area boundaries without splitting reporting districts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.functions.geodesy import position
from beatbook.operators.ranking import top_n_per_group
from beatbook.operators.regions import find_reachable_districts, partition_districts
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import collect_if_small

MAX_MAP_ROWS = 100_000

_ASSIGNMENT_SCHEMA = (
    "rpt_dist_no string, lat double, lon double, incidents bigint, on_map boolean, "
    "station_id bigint, division string, area_incidents bigint, area_limit bigint"
)
_AXES = ["x", "y", "z"]


def redraw_areas(
    incidents: DataFrame,
    stations: DataFrame,
    borders: DataFrame,
    headroom: float = 0.1,
    max_map_rows: int = MAX_MAP_ROWS,
) -> DataFrame:
    """Assign each reporting district to exactly one station building.

    A district is located at the median coordinates of its incidents. Each area is contiguous
    according to ``borders``; a disconnected component is treated as adjacent to the nearest
    connected district. A district that is not ``on_map``, usually a mistyped number, inherits
    the assignment of the nearest mapped district.

    ``area_limit`` is ``headroom`` above the larger of an equal share of incidents and the count
    of the area's busiest district. ``area_incidents`` can exceed it if the search finds no better
    partition, for example with very coarse districts. Raises ``ValueError`` if the district,
    border or station table has more than ``max_map_rows`` rows.
    """

    def collect_to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
        table = collect_if_small(df, max_map_rows)
        if table is None:
            raise ValueError(
                f"The map has over {max_map_rows} districts, borders or stations."
            )
        return table.to_pandas().sort_values(list(sort_columns), ignore_index=True)

    medians = {name: f"percentile_approx({name}, 0.5, 1000)" for name in ("lat", "lon")}
    by_district = incidents.dropna(subset="rpt_dist_no").groupBy("rpt_dist_no")
    mapped_districts = borders.selectExpr(
        "explode(array(a, b)) AS rpt_dist_no", "true AS on_map"
    ).distinct()
    districts = (
        by_district.agg(*to_aliased_columns(**medians, incidents="count(*)"))
        .join(mapped_districts, "rpt_dist_no", "full")
        .fillna({"incidents": 0, "on_map": False})
    )
    districts = collect_to_pandas(
        districts.selectExpr("*", f"inline(array({position()}))"), "rpt_dist_no"
    )
    buildings = top_n_per_group(
        stations, ["station_lat", "station_lon"], "station_id", 1
    )
    position_expr = f"inline(array({position('station_lat', 'station_lon')}))"
    buildings = collect_to_pandas(
        buildings.selectExpr("station_id", "division", position_expr), "station_id"
    )
    if buildings.empty or not districts.incidents.any():
        return incidents.sparkSession.read.schema(_ASSIGNMENT_SCHEMA).parquet()

    assignments, limits = _assign_districts(
        districts, collect_to_pandas(borders, "a", "b"), buildings, headroom
    )
    areas = buildings.drop(columns=_AXES).assign(
        area_incidents=np.bincount(
            assignments, districts.incidents, len(buildings)
        ).astype(np.int64),
        area_limit=limits.astype(np.int64),
    )
    result = districts.drop(columns=_AXES).join(
        areas.iloc[assignments].reset_index(drop=True)
    )
    return incidents.sparkSession.createDataFrame(result, _ASSIGNMENT_SCHEMA).replace(
        float("nan"), None
    )


def _assign_districts(
    districts: pd.DataFrame,
    borders: pd.DataFrame,
    buildings: pd.DataFrame,
    headroom: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the assigned building index per district and the incident limit per building."""
    # If no incident refers to a mapped district, use all districts as graph nodes.
    has_mapped_incidents = districts.incidents[districts.on_map].any()
    nodes = districts[districts.on_map] if has_mapped_incidents else districts
    index_by_district = {
        district_id: index for index, district_id in enumerate(nodes.rpt_dist_no)
    }
    neighbours = [set() for _ in index_by_district]
    for a, b in zip(borders.a.map(index_by_district), borders.b.map(index_by_district)):
        neighbours[a].add(b)
        neighbours[b].add(a)
    points = _impute_missing_points(nodes[_AXES].to_numpy(copy=True), neighbours)
    _connect_components(points, neighbours)

    node_indices = [
        (
            index_by_district[district_id]
            if district_id in index_by_district
            else _distances(points, point).argmin()
        )
        for district_id, point in zip(
            districts.rpt_dist_no, districts[_AXES].to_numpy()
        )
    ]
    weights = np.bincount(node_indices, districts.incidents)
    distances = np.column_stack(
        [_distances(points, point) for point in buildings[_AXES].to_numpy()]
    )
    assignments, limits = partition_districts(weights, distances, neighbours, headroom)
    return assignments[node_indices], limits


def _impute_missing_points(
    points: np.ndarray, neighbours: list[set[int]]
) -> np.ndarray:
    """Impute positions, in place, for districts without incidents.

    Uses the mean of the known neighbouring positions, falling back to the citywide median.
    """
    while True:
        is_known = ~np.isnan(points[:, 0])
        missing_indices = np.flatnonzero(~is_known)
        known_neighbours = {
            index: [neighbour for neighbour in neighbours[index] if is_known[neighbour]]
            for index in missing_indices
        }
        if not any(known_neighbours.values()):
            points[missing_indices] = np.median(points[is_known], axis=0)
            return points
        for district, known_indices in known_neighbours.items():
            points[district] = (
                points[known_indices].mean(axis=0) if known_indices else np.nan
            )


def _connect_components(points: np.ndarray, neighbours: list[set[int]]) -> None:
    is_unvisited = np.ones(len(points), dtype=bool)
    while is_unvisited.any():
        start_node = int(is_unvisited.argmax())
        visited_nodes = np.flatnonzero(~is_unvisited)
        is_unvisited[
            list(find_reachable_districts(start_node, neighbours, is_unvisited))
        ] = False
        if len(visited_nodes):
            nearest_node = int(
                visited_nodes[
                    _distances(points[visited_nodes], points[start_node]).argmin()
                ]
            )
            neighbours[start_node].add(nearest_node)
            neighbours[nearest_node].add(start_node)


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - point, axis=1)


def redraw_area_boundaries(
    spark: SparkSession,
    data_dir: str,
    headroom: float = 0.1,
    max_map_rows: int = MAX_MAP_ROWS,
) -> DataFrame:
    """Regroup reporting districts into contiguous station areas with balanced workloads."""
    data = DataFolder(spark, data_dir)
    incidents = data.located_incidents("rpt_dist_no")
    return redraw_areas(
        incidents, data.located_stations(), data.borders(), headroom, max_map_rows
    )
