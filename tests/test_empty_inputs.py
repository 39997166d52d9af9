"""Tests that jobs which iterate, fit models or branch on their data handle empty input."""

import pytest

from beatbook.cli import discover_jobs


@pytest.mark.parametrize(
    "name",
    [
        "approx_busiest_places",
        "area_median_point",
        "balance_station_workload",
        "descent_lowest_income",
        "firearm_density_clusters",
        "forecast_area_months",
        "forecast_cell_risk",
        "frequent_method_sets",
        "hotspot_regions",
        "link_offence_series",
        "nearest_distance_by_year",
        "redraw_area_boundaries",
        "release_anonymised_incidents",
        "upsert_incident_updates",
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert discover_jobs()[name](spark, empty_dir).collect() == []


def test_empty_input_publishes_eight_empty_reports(spark, empty_dir):
    manifest_df = discover_jobs()["publish_all_reports"](spark, empty_dir)
    assert [row.row_count for row in manifest_df.collect()] == [0] * 8
