"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from itertools import combinations

import pytest

from beatbook.plans.estimates import distinct, distributions
from tests.support import select_rows


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate too many locations for any sketch to be exact; a third of the rows are Zipfian."""
    location_expr = "IF(id % 3 = 0, floor(pow(2000, id * 7919 % 100003 / 100003)), 2000 + id % 140000)"
    return spark.range(300_000, numPartitions=6).selectExpr(
        "id DIV 2 AS dr_no",
        f"37 + {location_expr} / 1e6 AS lat",
        "-112D AS lon",
        "int(id % 2) AS area",
        "make_date(int(2020 + id DIV 100000), 1, 1) AS date_rptd",
    )


def assert_close_counts(estimates, exact_rows):
    estimates = {row[:2]: row[2:] for row in estimates}
    assert estimates.keys() == {row[:2] for row in exact_rows}
    for year, area, incident_count, *distinct_counts in exact_rows:
        assert estimates[year, area][0] == incident_count
        assert estimates[year, area][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_high_cardinality_distinct_counts_are_within_tolerance(crowd):
    exact_df = crowd.sparkSession.sql(
        "SELECT year(date_rptd), area, count(*), count(DISTINCT lat), count(DISTINCT dr_no) "
        "FROM {crowd} GROUP BY CUBE (1, 2)",
        crowd=crowd,
    )
    estimates_df = distinct.estimate_with_totals(distinct.sketch_years_and_areas(crowd))
    assert_close_counts(estimates_df.collect(), exact_df.collect())


def test_estimates_totals_from_stored_sketches(spark, awkward_dir, tmp_path):
    exact_rows = select_rows(
        awkward_dir,
        "SELECT year, area, count(*), count(DISTINCT (lat, lon)), count(DISTINCT dr_no) "
        "FROM located WHERE year NOT NULL AND area NOT NULL GROUP BY CUBE (year, area)",
    )
    distinct.approx_distinct_places(spark, awkward_dir, str(tmp_path))
    estimates_df = distinct.estimate_with_totals(spark.read.parquet(str(tmp_path)))
    assert_close_counts(
        estimates_df.collect(), [tuple(row.values()) for row in exact_rows]
    )


def test_estimates_location_overlap_for_all_year_pairs(crowd):
    locations_df = crowd.selectExpr("year(date_rptd) AS year", "lat")
    year_groups = locations_df.toArrow().to_pandas().groupby("year")
    locations_by_year = {year: set(group.lat) for year, group in year_groups}
    overlaps = sorted(distinct.estimate_overlaps(crowd).collect())
    assert [row[:2] for row in overlaps] == list(
        combinations(sorted(locations_by_year), 2)
    )
    for year_a, year_b, union_size, intersection_size, jaccard in overlaps:
        a = locations_by_year[year_a]
        b = locations_by_year[year_b]
        assert (union_size, intersection_size) == pytest.approx(
            (len(a | b), len(a & b)), abs=0.05 * len(a | b)
        )
        assert jaccard == intersection_size / union_size


def test_heavy_hitters_include_all_frequent_and_no_rare_locations(crowd):
    exact_counts = crowd.toArrow().to_pandas().lat.value_counts()
    heavy_hitters = distributions.estimate_busiest_places(crowd).collect()
    assert {row.lat for row in heavy_hitters} >= set(
        exact_counts[exact_counts >= 300].index
    )
    for row in heavy_hitters:
        assert (
            exact_counts[row.lat] >= 150
            and abs(row.incidents - exact_counts[row.lat]) <= 150
        )
        assert (row.lon, row.total) == (-112, 300_000)


def test_distance_quantile_rank_error_is_within_half_a_percent(spark, sample_dir):
    exact_rows = select_rows(
        sample_dir,
        "SELECT year, list(km ORDER BY km) AS sorted FROM located "
        "JOIN (SELECT lat, lon, min(km) AS km FROM distances GROUP BY ALL) USING (lat, lon) "
        "WHERE year NOT NULL GROUP BY year",
    )
    distances_by_year = {row["year"]: row["sorted"] for row in exact_rows}
    estimates = distributions.approx_distance_quantiles(spark, sample_dir).collect()
    assert {row[:2] for row in estimates} == {
        (y, pct) for y in distances_by_year for pct in (50, 90, 99)
    }
    for year, pct, count, distance_km in estimates:
        assert count == len(distances_by_year[year])
        lower_bound = distances_by_year[year][
            max(math.floor(count * (pct - 0.5) / 100), 1) - 1
        ]
        upper_bound = distances_by_year[year][math.ceil(count * (pct + 0.5) / 100) - 1]
        assert lower_bound * (1 - 1e-6) <= distance_km <= upper_bound * (1 + 1e-6)
