"""Tests for distance joins, nearest stations, geometric medians and capacitated assignment."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from beatbook.operators import cell_pairs, nearest, proximity
from beatbook.operators.assignment import assign_with_capacity, solve_min_cost_flow
from beatbook.operators.cell_pairs import (
    find_points_with_neighbours,
    count_weighted_pairs,
)
from beatbook.operators.median_point import compute_geometric_medians
from beatbook.operators.proximity import (
    cluster_within_radius,
    join_within_radius,
    with_position,
)
from tests.support import (
    create_df,
    group_by_label,
    find_connected_components,
    collect_sorted_rows,
    vincenty_km,
)

STATION_SCHEMA = (
    "station_id bigint, division string, station_lat double, station_lon double"
)
PLACE_SCHEMA = "lat double, lon double, incidents bigint"


def generate_points(
    seed: int, count: int, stddev: float, lat: float = 37, lon: float = -112
):
    rng = random.Random(seed)
    return [
        (lat + rng.gauss(0, stddev), lon + rng.gauss(0, stddev)) for _ in range(count)
    ]


def create_points_df(spark, points):
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    return create_df(spark, "id bigint, lat double, lon double", rows)


def create_stations_df(spark, points):
    return create_df(
        spark, STATION_SCHEMA, [(n, f"D{n}", *point) for n, point in enumerate(points)]
    )


@pytest.fixture(params=["short list", "long list"])
def either_station_list(request, monkeypatch):
    if request.param == "long list":
        monkeypatch.setattr(nearest, "SHORTLISTED_STATIONS", 4)


@pytest.mark.parametrize("radius_km", [0.3, 900])
def test_radius_join_handles_pole_and_antimeridian(spark, radius_km):
    points = generate_points(1, 60, 0.004) + [
        (89.999, lon) for lon in (-170.0, -20.0, 95.0)
    ]
    points += [
        (10.0, 179.9995),
        (10.0, -179.9995),
        (43.0, -112.0),
        (37.0, -112.0),
        (37.0, -112.0),
    ]
    left_df = with_position(create_points_df(spark, points))
    right_df = left_df.selectExpr("id AS other", "position AS other_position")
    expected = [
        (a, b)
        for (a, p), (b, q) in itertools.product(enumerate(points), repeat=2)
        if abs(p[0] - q[0]) < 20 and vincenty_km(*p, *q) <= radius_km
    ]
    assert (
        collect_sorted_rows(
            join_within_radius(left_df, right_df, radius_km), "id", "other"
        )
        == expected
    )


def test_nearest_join_matches_brute_force_on_dense_points(spark):
    left_points = generate_points(12, 40, 0.0001) + generate_points(13, 60, 0.002)
    right_points = generate_points(14, 1000, 0.0001)
    expected = []
    for left_id, point in enumerate(left_points):
        distances = [vincenty_km(*point, *other) for other in right_points]
        max_km = min(min(distances) + 0.001, 0.25)
        expected += [
            (left_id, right_id) for right_id, km in enumerate(distances) if km <= max_km
        ]
    left_df, right_df = (
        with_position(create_points_df(spark, side))
        for side in (left_points, right_points)
    )
    right_df = right_df.selectExpr("id AS other", "position AS other_position")
    assert (
        collect_sorted_rows(
            proximity.join_nearest_within_radius(left_df, right_df, 0.25, 0.001),
            "id",
            "other",
        )
        == expected
    )


def generate_uniform_points(spark, count: int, side_km: float):
    """Return uniform random points with weights and days, and their Euclidean distance matrix."""
    rng = np.random.default_rng(count)
    points = [37, -112] + rng.random((count, 2)) * side_km / np.array([111, 89])
    points_df = with_position(create_points_df(spark, points.tolist())).selectExpr(
        "*", "id % 3 + 1 AS weight", "date_add(DATE'2020-01-01', int(id % 2)) AS day"
    )
    positions = np.array(collect_sorted_rows(points_df, "id", "position.*"))[:, 1:]
    return points_df, np.sqrt(
        sum(np.square(axis[:, None] - axis) for axis in positions.T)
    )


def test_weighted_pair_counts_are_exact_for_dense_and_sparse_cells(spark, monkeypatch):
    monkeypatch.setattr(proximity, "CROWD_SIZE", 5)
    points_df, km = generate_uniform_points(spark, 500, 0.3)
    pair_counts = Counter()
    for row in count_weighted_pairs(points_df, (0.1, 0.2), days=(0, 1)).collect():
        pair_counts[row.days_apart, row.distance_km <= 0.1] += row.pairs
    weights = np.arange(500) % 3 + 1
    days = np.arange(500) % 2
    assert pair_counts == {
        (days_apart, is_close): weights
        @ (band & (days - days[:, None] == days_apart))
        @ weights
        for days_apart in (0, 1)
        for is_close, band in ((True, km <= 0.1), (False, (km > 0.1) & (km <= 0.2)))
    }


def test_candidate_pairs_grow_subquadratically_with_density(spark, monkeypatch):
    monkeypatch.setattr(proximity, "CROWD_SIZE", 8)
    pair_dfs = []
    for name in ("_first_pairs", "_split_pairs"):
        step = getattr(cell_pairs, name)
        monkeypatch.setattr(
            cell_pairs,
            name,
            lambda *args, step=step: pair_dfs.append(step(*args)) or pair_dfs[-1],
        )
    candidate_counts = []
    for count in (400, 4000):
        pair_dfs.clear()
        points_df, km = generate_uniform_points(spark, count, 0.2)
        weights = np.arange(count) % 3 + 1
        total = (
            count_weighted_pairs(points_df, [0.1]).selectExpr("sum(pairs)").first()[0]
        )
        assert total == weights @ (km <= 0.1) @ weights
        candidate_counts.append(sum(df.count() for df in pair_dfs))
    assert candidate_counts[1] < 50 * candidate_counts[0]


@pytest.mark.parametrize("needed, by", [(250, []), (1, ["label"])])
def test_neighbour_weight_threshold_matches_brute_force(spark, monkeypatch, needed, by):
    monkeypatch.setattr(proximity, "CROWD_SIZE", 6)
    points_df, km = generate_uniform_points(spark, 500, 0.3)
    points_df = points_df.selectExpr("*", f"{bool(by)} AND lat > 37.002 AS label")
    labels = np.array(collect_sorted_rows(points_df, "id", "label"))[:, 1]
    result_df = find_points_with_neighbours(
        points_df.drop("label"), points_df, 0.1, needed, by
    )
    expected = [
        (point_id, label)[: 1 + len(by)]
        for point_id in range(500)
        for label in (False, True)
        if ((km[point_id] <= 0.1) & (labels == label)) @ (np.arange(500) % 3 + 1)
        >= needed
    ]
    assert len(expected) % 500 > 0
    assert (
        collect_sorted_rows(
            result_df.join(points_df.select("id", "position"), "position"), "id", *by
        )
        == expected
    )


@pytest.mark.parametrize("max_days", [None, 7])
@pytest.mark.parametrize("crowd_size", [1, 1000])
def test_radius_clustering_matches_brute_force(
    spark, monkeypatch, crowd_size, max_days
):
    monkeypatch.setattr(proximity, "CROWD_SIZE", crowd_size)
    rng = random.Random(2)
    points = generate_points(2, 170, 0.004) + generate_points(3, 60, 0.0002)
    days = [date(2019, 12, 1) + timedelta(days=rng.randrange(90)) for _ in points]
    rows = [(point_id, *point, days[point_id]) for point_id, point in enumerate(points)]
    edges = [
        (a[0], b[0])
        for a, b in itertools.combinations_with_replacement(rows, 2)
        if max_days is None or abs((a[3] - b[3]).days) <= max_days
        if vincenty_km(*a[1:3], *b[1:3]) <= 0.1
    ]
    events_df = with_position(
        create_df(spark, "id bigint, lat double, lon double, day date", rows)
    )
    clustered_df = cluster_within_radius(events_df, 0.1, max_days)
    assert group_by_label(
        collect_sorted_rows(clustered_df, "id", "cluster")
    ) == find_connected_components(edges)


@pytest.mark.usefixtures("either_station_list")
def test_two_nearest_stations_match_brute_force(spark):
    stations = generate_points(3, 12, 0.1)
    stations.append(stations[0])
    points = (
        generate_points(4, 400, 0.2)
        + stations[:2]
        + [(39.5, -112.0), (1.0, -1.0), (90.0, -180.0)]
    )
    by_distance = [
        sorted((vincenty_km(*p, *s), n) for n, s in enumerate(stations)) for p in points
    ]
    places_df = create_points_df(spark, points)
    stations_df = create_stations_df(spark, stations)

    ranked_df = nearest.rank_nearest_stations(places_df, stations_df, count=2)
    assert collect_sorted_rows(ranked_df, "id", "rank", "station_id") == [
        (point_id, rank, ranking[rank - 1][1])
        for point_id, ranking in enumerate(by_distance)
        for rank in (1, 2)
    ]
    min_distances = collect_sorted_rows(
        nearest.with_nearest_distance(places_df, stations_df), "id", "distance_km"
    )
    expected = [ranking[0][0] for ranking in by_distance]
    assert [km for _, km in min_distances] == pytest.approx(expected, abs=1e-6)


def test_nearest_candidates_include_ties_at_float_precision(spark):
    stations_df = create_stations_df(
        spark, [(34.0, -118.25), (34.0, -118.75), (34.5, -118.5)]
    )
    midpoint_df = create_points_df(spark, [(34.0, -118.5)])
    pairs_df = nearest.find_nearest_candidates(
        midpoint_df, stations_df, sql_type="float"
    )
    distance = pytest.approx(23.09619, rel=1e-6)
    assert collect_sorted_rows(pairs_df, "station_id", "distance_km") == [
        (0, distance),
        (1, distance),
    ]


@pytest.mark.usefixtures("either_station_list")
def test_station_cross_join_and_min_cost_station_match_brute_force(spark):
    stations = generate_points(5, 9, 0.1)
    points = generate_points(6, 20, 0.1)
    places_df = create_points_df(spark, points)
    stations_df = create_stations_df(spark, stations)
    pairs = collect_sorted_rows(
        nearest.join_every_station(places_df, stations_df),
        "id",
        "station_id",
        "distance_km",
    )
    expected = [
        vincenty_km(*point, *station) for point in points for station in stations
    ]
    assert [pair[2] for pair in pairs] == pytest.approx(expected)

    min_cost_df = nearest.with_cheapest_station(
        places_df, stations_df, "abs(lat - station.station_lat)"
    )
    assert collect_sorted_rows(min_cost_df, "id", "station_id") == [
        (point_id, min(range(9), key=lambda s: abs(lat - stations[s][0])))
        for point_id, (lat, _) in enumerate(points)
    ]


def find_min_mean_distance_km(places) -> float:
    """Minimise the weighted mean distance by pattern search, starting at the best input point."""

    def mean_km(site):
        total = sum(
            weight * vincenty_km(*site, lat, lon) for lat, lon, weight in places
        )
        return total / sum(weight for *_, weight in places)

    site, step = min((place[:2] for place in places), key=mean_km), 4.0
    directions = [
        (np.cos(angle), np.sin(angle)) for angle in np.linspace(0, 2 * np.pi, 17)[1:]
    ]
    while step > 1e-7:
        candidates = [
            (site[0] + step * north, site[1] + step * east)
            for north, east in directions
        ]
        best = min([site, *candidates], key=mean_km)
        site, step = best, step / 2 if best == site else step
    return mean_km(site)


def test_geometric_medians_are_within_tolerance_of_optimum(spark):
    cluster = [(*point, 1) for point in generate_points(7, 20, 0.02)]
    groups = [
        cluster,
        [*cluster, (37.05, -112.05, 30)],
        [*cluster, (37.2, -112.2, 19)],
        [*cluster, (39.0, -112.0, 1), (60.0, -40.0, 2)],
        [(37 + step**2 / 500, -112.0, 1 + step % 3) for step in range(15)],
        [(37.0, -112.0, 5), (37.1, -112.1, 5)],
        [(10.0, -20.0, 1), (60.0, -100.0, 1), (15.0, -130.0, 1)],
        [(37.0123, -112.0456, 4)],
    ]
    rows = [(area, *place) for area, places in enumerate(groups) for place in places]
    sites = sorted(
        compute_geometric_medians(
            create_df(spark, f"area int, {PLACE_SCHEMA}", rows), "area"
        ).collect()
    )
    for site, places in zip(sites, groups, strict=True):
        total_km = sum(
            n * vincenty_km(site.site_lat, site.site_lon, y, x) for y, x, n in places
        )
        assert site.mean_km == pytest.approx(total_km / site.incidents)
        assert site.mean_km <= 1.001 * find_min_mean_distance_km(places)
    assert sites[-1][1:] == (4, 37.0123, -112.0456, 0)


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    cost = rng.integers(0, 6, (4, 3)).astype(float)
    supply = rng.integers(1, 3, 4)
    capacity = -(-supply.sum() // 3) + rng.permutation([-1, 0, 1])
    unit_sources = np.repeat(range(4), supply)
    min_cost = min(
        cost[unit_sources, assignment].sum()
        for assignment in itertools.product(range(3), repeat=len(unit_sources))
        if (np.bincount(assignment, minlength=3) <= capacity).all()
    )
    flows, prices = solve_min_cost_flow(cost, supply, capacity)
    assert (flows >= 0).all() and (flows.sum(axis=1) == supply).all()
    assert (flows.sum(axis=0) <= capacity).all()
    assert (flows * cost).sum() == min_cost
    assert supply @ (cost + prices).min(axis=1) - capacity @ prices == pytest.approx(
        min_cost
    )


@pytest.mark.parametrize("first_groups", [1, 4000])
def test_assignment_is_feasible_and_within_one_percent_of_optimum(spark, first_groups):
    stations = [*generate_points(8, 5, 0.1), (37.0, -112.0), (37.0, -112.0)]
    points = [*generate_points(9, 150, 0.05), (39.0, -112.0)]
    supply = np.array([150] + [1 + i % 3 for i in range(150)])
    places_df = create_df(
        spark, PLACE_SCHEMA, [(*p, n) for p, n in zip(points, supply, strict=True)]
    )
    stations_df = create_stations_df(spark, stations).selectExpr("*", "75L AS capacity")
    assignments_df = assign_with_capacity(places_df, stations_df, 0.01, first_groups)

    cost = np.array(
        [[vincenty_km(*point, *station) for station in stations] for point in points]
    )
    flows = np.zeros(cost.shape)
    for lat, lon, station_id, incidents, distance_km in assignments_df.collect():
        flows[points.index((lat, lon)), station_id] = incidents
        assert distance_km == pytest.approx(cost[points.index((lat, lon)), station_id])
    assert (flows.sum(axis=1) == supply).all() and flows.sum(axis=0).max() <= 75
    optimal_flows, _ = solve_min_cost_flow(cost, supply, np.full(len(stations), 75))
    assert (flows * cost).sum() <= 1.01 * (optimal_flows * cost).sum()


def test_solvers_raise_when_iteration_or_size_limits_are_too_low(spark):
    places_df = create_df(
        spark, PLACE_SCHEMA, [(*point, 1) for point in generate_points(9, 60, 0.05)]
    )
    stations_df = create_stations_df(spark, generate_points(8, 6, 0.05)).selectExpr(
        "*", "10L AS capacity"
    )
    with pytest.raises(RuntimeError, match="not proven"):
        assign_with_capacity(places_df, stations_df, first_groups=1, max_refinements=0)
    with pytest.raises(ValueError, match="max_summary_cells"):
        assign_with_capacity(places_df, stations_df, max_summary_cells=25)
    with pytest.raises(RuntimeError, match="not proven"):
        compute_geometric_medians(
            places_df.selectExpr("*", "1 AS area"), "area", max_passes=0
        )


def test_assignment_supports_more_than_1000_stations(spark):
    points = generate_points(15, 1001, 0.1)
    places_df = create_df(spark, PLACE_SCHEMA, [(*point, 3) for point in points[:20]])
    stations_df = create_stations_df(spark, points).selectExpr("*", "2L AS capacity")
    result_pdf = assign_with_capacity(places_df, stations_df).toArrow().to_pandas()
    assert (
        set(result_pdf.groupby("lat").incidents.sum()) == {3}
        and result_pdf.incidents.sum() == 60
    )
    assert result_pdf.groupby("station_id").incidents.sum().max() == 2
    assert result_pdf.incidents[result_pdf.distance_km == 0].sum() == 40
