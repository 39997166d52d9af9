"""Join points to their nearest stations without computing all pairwise distances.

Points have ``lat`` and ``lon``. Stations have a unique ``station_id``, ``station_lat`` and
``station_lon``, plus a ``division`` column that is passed through.
"""

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType

from beatbook.functions import double, let, to_aliased_columns
from beatbook.functions.geodesy import (
    EQUATORIAL_KM,
    POLAR_KM,
    SHORT_GEODESIC_KM,
    chord_km,
    geodesic_km,
    position,
    short_geodesic_km,
)
from beatbook.operators.frames import with_columns_evaluated_once, union_by_name
from beatbook.operators.joins import join_lookup
from beatbook.operators.proximity import join_within_radius, with_position
from beatbook.operators.ranking import top_n_per_group
from beatbook.sources.scratch import collect_if_small, materialize

# Above this many stations, search with distance joins instead of broadcasting candidate lists.
SHORTLISTED_STATIONS = 256

_MAP_SIDE = 64
_INITIAL_SEARCH_RADIUS_KM = 1.0
_MAX_GEODESIC_KM = 20_004
_STATION_STRUCT = "struct(station_id, division, other_position)"
# Distances within this factor of each other may tie when cast to 32-bit floats.
_TIE_FACTOR = 1 + 1e-6


def find_nearest_candidates(
    points: DataFrame, stations: DataFrame, count: int = 1, sql_type: str = "double"
) -> DataFrame:
    """Join each point to its ``count`` nearest stations, including ties and near-ties.

    Adds ``station_id``, ``division`` and ``distance_km`` of type ``sql_type``. The points are not
    shuffled; the caller resolves the rare near-ties with its own minimum or ranking.
    """
    pairs = _with_candidate_stations(points, stations, count).selectExpr(
        "*", "inline(_shortlist)"
    )
    return _with_pair_distance(pairs, points.columns, sql_type)


def rank_nearest_stations(
    places: DataFrame, stations: DataFrame, count: int, sql_type: str = "double"
) -> DataFrame:
    """Return the ``count`` nearest stations per distinct row with a ``rank``, breaking ties by ID."""
    candidates = find_nearest_candidates(places, stations, count, sql_type)
    return top_n_per_group(candidates, places.columns, "distance_km, station_id", count)


def with_nearest_distance(points: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``distance_km`` to the nearest station. Returns no rows if ``stations`` is empty."""
    first_position = "_shortlist[0].other_position"
    use_fast_path = f"size(_shortlist) = 1 AND {chord_km('position', first_position)} <= {SHORT_GEODESIC_KM}"
    candidate_distances = (
        f"transform(_shortlist.other_position, at -> {geodesic_km('position', 'at')})"
    )
    distance = f"IF({use_fast_path}, {short_geodesic_km('position', first_position)}, array_min({candidate_distances}))"
    candidates = _with_candidate_stations(points, stations, 1)
    return candidates.select(*points.columns, *to_aliased_columns(distance_km=distance))


def join_every_station(
    points: DataFrame, stations: DataFrame, sql_type: str = "double"
) -> DataFrame:
    """Cross join points and stations, adding ``distance_km``, for jobs that need every pair."""
    pairs, _ = _with_station_batches(
        with_position(points), _with_station_position(stations)
    )
    return _with_pair_distance(
        pairs.selectExpr("*", "inline(_stations)"), points.columns, sql_type
    )


def with_all_distances(points: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``distances``, the km to every station ordered by ID, without shuffling the points.

    Every task holds the full station list, so the caller must check its size first.
    """
    sorted_positions_expr = (
        "sort_array(collect_list(struct(station_id, other_position))).other_position"
    )
    positions = (
        _with_station_position(stations).selectExpr(sorted_positions_expr).scalar()
    )
    distances = f"transform(_positions, at -> {geodesic_km('position', 'at')})"
    df = with_position(points).withColumn("_positions", positions)
    return df.select(*points.columns, *to_aliased_columns(distances=distances))


def with_cheapest_station(
    places: DataFrame, stations: DataFrame, cost: str
) -> DataFrame:
    """Add the ``station_id`` that minimizes ``cost``, a SQL expression over ``station``.

    Input rows must be distinct. Ties go to the lowest ID. The ID is null if ``stations`` is empty.
    """
    df, num_batches = _with_station_batches(places, stations)
    best_in_batch = f"array_min(transform(_stations, station -> struct({cost}, station.station_id)))"
    if num_batches == 1:
        return df.select(
            *places.columns,
            *to_aliased_columns(station_id=f"{best_in_batch}.station_id"),
        )
    return df.groupBy(*places.columns).agg(
        *to_aliased_columns(station_id=f"min({best_in_batch}).station_id")
    )


def _with_station_batches(
    points: DataFrame, stations: DataFrame
) -> tuple[DataFrame, int]:
    """Attach all stations as bounded-size ``_stations`` arrays, one row per point and batch.

    A short station list becomes a single literal. Returns the DataFrame and the number of batches.
    """
    collected_stations = collect_if_small(stations, SHORTLISTED_STATIONS)
    if collected_stations is not None:
        stations_literal = from_json(
            lit(json.dumps(collected_stations.to_pylist())), ArrayType(stations.schema)
        )
        return points.withColumn("_stations", stations_literal), 1

    num_batches = math.ceil(stations.count() / SHORTLISTED_STATIONS)
    batches = stations.groupBy(
        *to_aliased_columns(_block=f"pmod(hash(station_id), {num_batches})")
    ).agg(
        *to_aliased_columns(
            _stations=f"collect_list(struct({', '.join(stations.columns)}))"
        )
    )
    replicated_points = points.selectExpr(
        "*", f"explode(sequence(0, {num_batches - 1})) AS _block"
    )
    return (
        join_lookup(replicated_points, batches, ["_block"]).drop("_block"),
        num_batches,
    )


def _with_station_position(stations: DataFrame) -> DataFrame:
    return stations.select(
        "station_id",
        "division",
        "station_lat",
        "station_lon",
        *to_aliased_columns(other_position=position("station_lat", "station_lon")),
    )


def _with_pair_distance(
    pairs: DataFrame, point_columns: list[str], sql_type: str
) -> DataFrame:
    distance = geodesic_km("position", "other_position", sql_type)
    return pairs.select(
        *point_columns,
        "station_id",
        "division",
        *to_aliased_columns(distance_km=distance),
    )


def _with_candidate_stations(
    points: DataFrame, stations: DataFrame, count: int
) -> DataFrame:
    """Add ``position`` and ``_shortlist``, candidate stations that include the ``count`` nearest."""
    stations = _with_station_position(stations)
    collected_stations = collect_if_small(stations, SHORTLISTED_STATIONS)
    if collected_stations is None and points.isStreaming:
        # Streams do not support a multi-pass search, so join each point to every station batch.
        df, _ = _with_station_batches(with_position(points), stations)
        return df.withColumnRenamed("_stations", "_shortlist")
    if collected_stations is None:
        candidates = _search_expanding_radius(
            points.select("lat", "lon").distinct(), stations, count
        )
        return with_position(join_lookup(points, candidates, ["lat", "lon"]))

    cell_expr, candidates = _build_candidate_grid(collected_stations, count)
    candidates = points.sparkSession.createDataFrame(candidates)
    indexed_points = points.selectExpr("*", f"{cell_expr} AS _cell")
    df = with_position(
        join_lookup(indexed_points, candidates, ["_cell"], strategy="broadcast")
    )

    # A geodesic exceeds its chord by a fraction less than (chord / Earth's diameter) squared.
    chord = chord_km("position", "station.other_position")
    kth_chord = f"sort_array(transform(_shortlist, station -> {chord}))[{count - 1}]"
    bound = f"_last * ({double(_TIE_FACTOR)} + pow(_last / {double(2 * POLAR_KM)}, 2))"
    pruned = let(
        "_last", kth_chord, f"filter(_shortlist, station -> {chord} <= {bound})"
    )
    return with_columns_evaluated_once(
        df, _shortlist=f"IF(size(_shortlist) > {count}, {pruned}, _shortlist)"
    )


def _build_candidate_grid(stations: pa.Table, count: int) -> tuple[str, pa.Table]:
    """Build a grid index of the stations that could be among the nearest to a point in each cell.

    Returns the SQL expression for a point's cell ID and a table of candidates per cell. For points
    outside the grid, every station is a candidate.
    """
    overflow_cell = _MAP_SIDE**2
    records = stations.select(["station_id", "division", "other_position"])
    records = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in records.columns], records.column_names
    )
    if not len(records):
        empty_candidates = pa.array([], pa.list_(records.type))
        return f"{overflow_cell}L", pa.table(
            {"_cell": pa.array([], pa.int64()), "_shortlist": empty_candidates}
        )

    lat = stations["station_lat"].to_numpy()
    lon = stations["station_lon"].to_numpy()
    (south, height), (west, width) = _compute_grid_axis(lat), _compute_grid_axis(lon)
    row, column = np.divmod(np.arange(overflow_cell), _MAP_SIDE)
    centres = _positions(south + (row + 0.5) * height, west + (column + 0.5) * width)
    chords = np.linalg.norm(centres[:, None] - _positions(lat, lon), axis=2)

    # A geodesic is bounded below by its chord and above by the maximum-curvature arc on that chord.
    max_curvature_radius = EQUATORIAL_KM**2 / POLAR_KM
    min_curvature_radius = POLAR_KM**2 / EQUATORIAL_KM
    cell_radius = max_curvature_radius * math.radians(math.hypot(height, width)) / 2
    max_chord = np.sort(chords, axis=1)[:, :count].max(axis=1) + cell_radius
    max_geodesic = (
        2
        * min_curvature_radius
        * np.arcsin(np.minimum(max_chord / (2 * min_curvature_radius), 1))
    )
    is_candidate = chords - cell_radius <= _TIE_FACTOR * max_geodesic[:, None]
    is_candidate = np.vstack([is_candidate, np.ones(len(records), dtype=bool)])

    offsets = np.concatenate([[0], is_candidate.sum(axis=1).cumsum()]).astype(np.int32)
    candidates = pa.ListArray.from_arrays(
        offsets, records.take(is_candidate.nonzero()[1])
    )
    point_row = f"floor((lat - {double(south)}) / {double(height)})"
    point_column = f"floor((lon - {double(west)}) / {double(width)})"
    in_bounds = " AND ".join(
        f"{i} BETWEEN 0 AND {_MAP_SIDE - 1}" for i in (point_row, point_column)
    )
    cell_expr = (
        f"IF({in_bounds}, {point_row} * {_MAP_SIDE} + {point_column}, {overflow_cell})"
    )
    return cell_expr, pa.table(
        {"_cell": np.arange(overflow_cell + 1), "_shortlist": candidates}
    )


def _compute_grid_axis(degrees: np.ndarray) -> tuple[float, float]:
    """Return the origin and cell size of an axis covering the values with a margin on both sides."""
    margin = max(0.4 * np.ptp(degrees), 0.1)
    return degrees.min() - margin, (np.ptp(degrees) + 2 * margin) / _MAP_SIDE


def _positions(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    reduced_lat = np.arctan2(POLAR_KM * np.sin(lat), EQUATORIAL_KM * np.cos(lat))
    parallel_radius = EQUATORIAL_KM * np.cos(reduced_lat)
    return np.stack(
        [
            parallel_radius * np.cos(lon),
            parallel_radius * np.sin(lon),
            POLAR_KM * np.sin(reduced_lat),
        ],
        axis=1,
    )


def _search_expanding_radius(
    places: DataFrame, stations: DataFrame, count: int
) -> DataFrame:
    """Find candidate stations with distance joins, expanding the radius for unresolved points."""
    stations = materialize(stations)
    unresolved = materialize(with_position(places))
    results = []
    radius = _INITIAL_SEARCH_RADIUS_KM
    while not results or not unresolved.isEmpty():
        pairs = join_within_radius(unresolved, stations, radius * _TIE_FACTOR)
        rank = "rank() OVER (PARTITION BY lat, lon ORDER BY float(distance_km))"
        nearest = pairs.selectExpr("*", f"{rank} AS _rank").filter(f"_rank <= {count}")
        candidates = nearest.groupBy("lat", "lon").agg(
            *to_aliased_columns(
                _shortlist=f"collect_list({_STATION_STRUCT})",
                _certain=f"count_if(distance_km <= {double(radius)})",
            )
        )
        if radius > _MAX_GEODESIC_KM:
            results.append(materialize(candidates))
            break
        results.append(materialize(candidates.filter(f"_certain >= {count}")))
        unresolved = materialize(
            unresolved.join(results[-1], ["lat", "lon"], "left_anti")
        )
        radius *= 8
    return union_by_name(results).drop("_certain")
