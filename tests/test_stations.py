"""Check station siting and workload jobs against Python reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest

from beatbook.operators.assignment import solve_min_cost_flow
from beatbook.plans.stations import boundaries, siting, workload
from tests.city import report, station, write_city_tables
from tests.support import (
    find_connected_components,
    collect_sorted_rows,
    select_rows,
    vincenty_km,
)


@pytest.fixture(scope="module")
def places(awkward_dir) -> dict[tuple, int]:
    rows = select_rows(awkward_dir, "SELECT lat, lon FROM firearms")
    return Counter((row["lat"], row["lon"]) for row in rows)


@pytest.fixture(scope="module")
def stations(awkward_dir) -> dict[int, tuple]:
    rows = select_rows(awkward_dir, "SELECT * FROM sites ORDER BY station_id")
    return {row["station_id"]: (row["lat2"], row["lon2"]) for row in rows}


def test_relocation_matches_ten_kmeans_iterations(spark, awkward_dir, places, stations):
    points = np.array(list(places))
    weights = np.array(list(places.values()))
    centroids = np.array(list(stations.values()))
    scale = np.array([1, math.cos(math.radians(centroids[:, 0].mean()))])
    for _ in range(10):
        labels = (
            (((points[:, None] - centroids) * scale) ** 2).sum(axis=2).argmin(axis=1)
        )
        for label in set(labels):
            centroids[label] = np.average(
                points[labels == label], 0, weights[labels == label]
            )

    actual = sorted(siting.relocate_stations(spark, awkward_dir).collect())
    assert [row.station_id for row in actual] == list(stations)
    assert [row.incidents for row in actual] == list(
        np.bincount(labels, weights, len(centroids))
    )
    np.testing.assert_allclose(
        [(row.new_lat, row.new_lon) for row in actual], centroids, atol=1e-9
    )


def test_area_medians_are_no_worse_than_best_incident_point(spark, awkward_dir):
    incidents = select_rows(
        awkward_dir, "SELECT area, lat, lon FROM firearms WHERE area NOT NULL"
    )
    sites = siting.area_median_point(spark, awkward_dir).collect()
    assert {site.area: site.incidents for site in sites} == Counter(
        r["area"] for r in incidents
    )
    for site in sites:
        points = Counter(
            (r["lat"], r["lon"]) for r in incidents if r["area"] == site.area
        )
        min_total_km = min(
            sum(n * vincenty_km(*p, *q) for q, n in points.items()) for p in points
        )
        assert site.mean_km * site.incidents <= 1.001 * min_total_km


def test_site_selection_matches_greedy_max_coverage(
    spark, awkward_dir, places, stations
):
    uncovered = {
        p
        for p in places
        if all(vincenty_km(*p, *site) > 2 for site in stations.values())
    }
    cells = sorted(
        {tuple(round(degrees * 1e6) // 10_000 for degrees in p) for p in places}
    )
    coverage = {
        (y, x): {
            p
            for p in uncovered
            if vincenty_km(*p, (y + 0.5) / 100, (x + 0.5) / 100) <= 2
        }
        for y, x in cells
    }
    expected = []
    for rank in range(1, 6):
        gains = {
            cell: sum(places[p] for p in coverage[cell] & uncovered) for cell in cells
        }
        best_cell = max(cells, key=gains.get)
        uncovered -= coverage[best_cell]
        expected.append(
            (rank, *best_cell, gains[best_cell], sum(places[p] for p in uncovered))
        )
    assert (
        collect_sorted_rows(siting.choose_new_station_sites(spark, awkward_dir))
        == expected
    )


def test_site_selection_stops_at_full_coverage(spark, tmp_path):
    data_dir = write_city_tables(tmp_path, incidents_archive=[report(1), report(2)])
    assert collect_sorted_rows(siting.choose_new_station_sites(spark, data_dir)) == [
        (1, 3700, -11200, 2, 0)
    ]


def test_balanced_workload_is_within_capacity_and_near_optimal(
    spark, awkward_dir, places, stations
):
    capacity = math.ceil(1.25 * places.total() / len(stations))
    assigned_by_place = Counter()
    load_by_station = Counter()
    total_km = 0
    for row in workload.balance_station_workload(spark, awkward_dir).collect():
        assigned_by_place[row.lat, row.lon] += row.incidents
        load_by_station[row.station_id] += row.incidents
        total_km += row.incidents * row.distance_km
    assert assigned_by_place == places and max(load_by_station.values()) <= capacity

    cost = np.array(
        [[vincenty_km(*p, *site) for site in stations.values()] for p in places]
    )
    supply = np.array(list(places.values()))
    optimal_flows, _ = solve_min_cost_flow(
        cost, supply, np.full(len(stations), capacity)
    )
    assert total_km <= 1.01 * (optimal_flows * cost).sum()


def test_redrawn_areas_are_complete_balanced_and_contiguous(spark, tmp_path):
    blocks = [(y, x) for y in range(12) for x in range(12)]
    reports = [
        report(1, rpt_dist_no=f"{y} {x}", lat=str(37 + y / 100), lon=str(-112 + x / 80))
        for y, x in blocks
        for _ in range(9 if y < 4 else 3)
    ]
    # Add one report with outlier coordinates and one with a null district.
    reports += [report(2, rpt_dist_no="0 0", lat="39"), report(3, rpt_dist_no=None)]
    corners = [(37.02, -111.97), (37.02, -111.89), (37.09, -111.97), (37.09, -111.89)]
    station_rows = [
        station(n, "1", f"D{n}", *point)
        for n, point in enumerate([*corners, corners[0]])
    ]
    edges = [(a, b) for a in blocks for b in blocks if math.dist(a, b) <= 1]
    borders = [
        {"rpt_dist_no": "%d %d" % a, "neighbour_dist_no": "%d %d" % b} for a, b in edges
    ]
    data_dir = write_city_tables(
        tmp_path,
        incidents_archive=reports,
        stations=station_rows,
        district_borders=[*borders, {}],
    )

    districts = boundaries.redraw_area_boundaries(spark, data_dir).collect()
    assignments = {
        tuple(map(int, row.rpt_dist_no.split())): row.station_id for row in districts
    }
    assert len(districts) == len(blocks) and set(assignments.values()) == {0, 1, 2, 3}
    assert max(row.area_incidents for row in districts) <= 1.1 * len(reports) / 4
    assert (
        len(
            find_connected_components(
                (a, b) for a, b in edges if assignments[a] == assignments[b]
            )
        )
        == 4
    )


def test_areas_stay_contiguous_and_balanced_with_skewed_districts(spark, sample_dir):
    districts = (
        boundaries.redraw_area_boundaries(spark, sample_dir).toArrow().to_pandas()
    )
    [total] = select_rows(
        sample_dir, "SELECT count(rpt_dist_no) AS incidents FROM located"
    )
    assert (
        districts.rpt_dist_no.is_unique
        and districts.incidents.sum() == total["incidents"]
    )
    assert (districts.area_incidents <= districts.area_limit).all()
    *loads, max_load = np.sort(districts.groupby("station_id").incidents.sum())
    assert max_load < 1.1 * districts.incidents.max()
    assert 0.85 * np.mean(loads) <= loads[0] and loads[-1] <= 1.11 * np.mean(loads)

    assignments = dict(zip(districts.rpt_dist_no, districts.station_id))
    borders = [
        tuple(row.values()) for row in select_rows(sample_dir, "FROM district_borders")
    ]
    intra_area_edges = [
        (a, b) for a, b in borders if a and b and assignments[a] == assignments[b]
    ]
    self_loops = [
        (district, district) for district in districts.rpt_dist_no[districts.on_map]
    ]
    assert (
        len(find_connected_components(intra_area_edges + self_loops)) == len(loads) + 1
    )


def test_districts_without_borders_are_still_assigned(spark, awkward_dir):
    districts_df = boundaries.redraw_area_boundaries(spark, awkward_dir)
    counts = select_rows(
        awkward_dir,
        "SELECT rpt_dist_no, count(*) FROM located "
        "WHERE rpt_dist_no NOT NULL GROUP BY 1 ORDER BY 1",
    )
    assert collect_sorted_rows(districts_df, "rpt_dist_no", "incidents") == [
        tuple(r.values()) for r in counts
    ]
