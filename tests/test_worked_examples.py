"""Check jobs against hand-calculated results on small synthetic datasets."""

from datetime import date, timedelta

import pytest

from beatbook.cli import discover_jobs
from tests.city import FEED_START, report, station, update, write_city_tables
from tests.support import collect_sorted_rows

# WGS-84 meridian arc lengths from 37 degrees north to 37.1 and 37.2, respectively.
TENTH_KM, FIFTH_KM = 11.09786, 22.19590


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named job on a dataset built from the given tables."""
    return lambda name, **tables: discover_jobs()[name](
        spark, write_city_tables(tmp_path / name, **tables)
    )


def about(value: float):
    return pytest.approx(value, rel=1e-5)


def test_assigned_distances_by_year_and_division_aggregate_same_pairs(run):
    tables = {
        "stations": [
            station(1, "01", "SOUTH", 37, -112),
            station(2, "2", "NORTH", 37.2, -112),
        ],
        "incidents_archive": [
            report(1, lat="37.1"),
            report(2, lat="37.2"),
            report(3, area="2", date_rptd="1/1/2016"),
            report(4, weapon_used_cd="400"),
            report(5, lat="0", lon="0"),
            report(6, area="9"),
        ],
        "incidents_current": [report(7, date_rptd="1/1/2016")],
    }
    assert run("assigned_distance_by_year", **tables).collect() == [
        (2015, about((TENTH_KM + FIFTH_KM) / 2), 2),
        (2016, about(FIFTH_KM / 2), 2),
    ]
    assert run("assigned_distance_by_division", **tables).collect() == [
        ("SOUTH", about((TENTH_KM + FIFTH_KM) / 3), 3),
        ("NORTH", about(FIFTH_KM), 1),
    ]


def test_descent_highest_income_counts_each_matching_geocode_row(run):
    incomes = {
        "01": "$90,000",
        "02": "$100,000",
        "03": "$95,000",
        "04": "$999",
        "05": "$250,000+",
    }
    points = [("37", "01"), ("37.0", "01-77"), ("38", "02"), ("39", "04"), ("40", "05")]
    victims = [
        ("37", "H"),
        ("38", "H"),
        ("38", "?"),
        ("38", ""),
        ("39", "W"),
        ("40", "W"),
    ]
    result_df = run(
        "descent_highest_income",
        zip_income=[
            {"zip_code": z, "estimated_median_income": v} for z, v in incomes.items()
        ],
        geocodes=[{"lat": lat, "lon": "-112", "zipcode": code} for lat, code in points],
        incidents_archive=[
            report(1, lat=lat, vict_descent=code) for lat, code in victims
        ],
        incidents_current=[report(2, date_rptd="1/1/2016")],
    )
    assert result_df.collect() == [("Hispanic/Latin/Mexican", 3), ("?", 1)]


def test_deduplication_keeps_one_row_and_prefers_current_extract(run):
    result_df = run(
        "deduplicate_incidents",
        incidents_archive=[report(1), report(2), report(2)],
        incidents_current=[report(1, case_status="CLOSED")],
    )
    assert collect_sorted_rows(result_df, "dr_no", "case_status") == [
        (1, "CLOSED"),
        (2, "OPEN"),
    ]


def test_enrichment_deduplicates_lookups_and_keeps_unmatched_rows(run):
    unmatched = report(2, lat="?", area="9", time_occ=None, vict_descent="-")
    result_df = run(
        "enrich_incidents",
        incidents_archive=[report(1), unmatched],
        geocodes=[
            {"lat": "37", "lon": "-112", "zipcode": code} for code in ("02", "01-5")
        ],
        zip_income=[
            {"zip_code": "01", "estimated_median_income": v} for v in ("$5", "$1,200")
        ],
        stations=[
            station(1, "1", "MAIN", 37.1, -112),
            station(2, "1", "ANNEX", 37, -112),
        ],
    )
    assert collect_sorted_rows(result_df) == [
        (1, date(2015, 3, 14), "morning", "White", "01", 1200, "MAIN", about(TENTH_KM)),
        (2, date(2015, 3, 14), "night", "-", None, None, None, None),
    ]


def test_cube_contains_each_subtotal_once(run):
    cube_df = run(
        "incident_cube", incidents_archive=[report(1), report(2), report(3, area="2")]
    )
    assert set(
        collect_sorted_rows(cube_df, "year", "area", "day_split", "incidents")
    ) == {
        (year, area, daypart, incidents)
        for year in (2015, None)
        for area, incidents in ((1, 2), (2, 1), (None, 3))
        for daypart in ("morning", None)
    }
    assert cube_df.count() == 12


def test_hotspot_z_scores_for_adjacent_and_isolated_cells(run):
    # Counts 5, 3, 1 and 3 have mean 3 and variance 2.
    lats = ["37.001"] * 5 + ["37.006"] * 3 + ["37.101"] + ["37.201"] * 3
    result_df = run(
        "hotspot_cells", incidents_archive=[report(1, lat=lat) for lat in lats]
    )
    adjacent_z = (8 - 2 * 3) / (2 * (4 * 2 - 2**2) / 3) ** 0.5
    isolated_z = (1 - 3) / 2**0.5
    assert collect_sorted_rows(result_df, "cell_y", "z_score") == [
        (7400, about(adjacent_z)),
        (7401, about(adjacent_z)),
        (7420, about(isolated_z)),
        (7440, 0),
    ]


def test_concentration_of_three_places(run):
    lats = ["37"] * 4 + ["37.1"] * 3 + ["37.2"] * 2
    result_df = run(
        "place_concentration", incidents_archive=[report(1, lat=lat) for lat in lats]
    )
    assert collect_sorted_rows(result_df) == [
        (2015, 9, 3, 2, about(4 / 9), about((1 + 2 + 1) / (3 * 9)))
    ]


def test_repair_fixes_swapped_coordinates_or_imputes_from_address(run):
    reports = [report(1, location_text="1 ELM"), report(2, lat="-112", lon="37")]
    reports += [report(3, lat="0", lon="0", location_text="1  ELM")]
    result_df = run(
        "repair_missing_points",
        incidents_archive=reports,
        geocodes=[{"lat": "37", "lon": "-112", "zipcode": "01"}] * 2,
    )
    assert collect_sorted_rows(result_df, "dr_no", "method", "lat", "lon") == [
        (2, "swapped", 37, -112),
        (3, "same_address", 37, -112),
    ]


def test_lateness_deduplicates_redeliveries_and_detects_out_of_order_updates(run):
    delayed = update(1, "new", 1, 7, published_at=FEED_START + timedelta(hours=4))
    result_df = run(
        "update_lateness", incident_updates=[delayed, delayed, update(2, "amend", 2, 7)]
    )
    assert collect_sorted_rows(result_df) == [(date(2024, 1, 9), 3, 2, 1, 3 * 3600, 1)]


def test_clearance_matches_kaplan_meier_and_ignores_changes_before_case_opens(run):
    changes = [
        # Opened after a withdrawal, and cleared on its second day.
        update(1, "withdraw", 0, 1),
        update(2, "new", 5, 1),
        update(3, "amend", 50, 1, case_status="ARREST"),
        # Withdrawn on its fourth day.
        update(4, "new", 0, 2),
        update(5, "withdraw", 80, 2),
        # Cleared on its eleventh day, when the feed ends.
        update(6, "new", 0, 3),
        update(7, "amend", 250, 3, case_status="CLOSED"),
        # Still open: the CLOSED amendment precedes the opening event and is ignored.
        update(8, "amend", 0, 4, case_status="CLOSED"),
        update(9, "new", 0, 4),
    ]
    assert collect_sorted_rows(
        run("case_clearance_rates", incident_updates=changes)
    ) == [
        ("210", 1, 4, 0, 0),
        ("210", 7, 4, 1, about(1 / 4)),
        ("210", 30, 4, 2, about(1 - 3 / 4 * 1 / 2)),
    ]
