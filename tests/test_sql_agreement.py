"""Check that every job with a DuckDB reference query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from beatbook.cli import discover_jobs
from beatbook.duckdb_sql import get_job_sql
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    get_physical_plan,
    run_duckdb,
    settings,
)

JOBS = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}
ORDERED_JOBS = {
    "top_months_per_year",
    "top_months_per_year_sql",
    "street_dayparts",
    "street_dayparts_positional",
    "descent_lowest_income",
    "descent_highest_income",
    "descent_by_income_hinted",
    "assigned_distance_by_year",
    "assigned_distance_by_division",
    "assigned_distance_hinted",
    "nearest_distance_by_year",
    "nearest_distance_by_division",
    "places_by_incidents",
}
UNWANTED_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def started_jobs(request, session, data_dir):
    """Run the selected tests' jobs concurrently, since they are mostly idle on small data."""

    def run_job(name):
        df = JOBS[name](session, data_dir)
        return (
            df.toArrow(),
            get_physical_plan(df),
            run_duckdb(data_dir, get_job_sql(JOBS[name])),
        )

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_job, name)
        for name in (t.callspec.params["name"] for t in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    yield from started_jobs(request, spark.newSession(), sample_dir)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    session = spark.newSession()
    with settings(
        session, LARGE_DATA_CONFIG | {"spark.sql.session.timeZone": "Pacific/Apia"}
    ):
        yield from started_jobs(request, session, awkward_dir)


def assert_matches_sql(name, actual, plan, expected):
    assert not [node for node in UNWANTED_PLAN_NODES if node in plan]
    assert expected.num_rows > 0
    assert_same_rows(actual, expected, ordered=name in ORDERED_JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_sample_data(sample_runs, name):
    assert_matches_sql(name, *sample_runs[name].result())


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_cases_without_broadcasts_in_another_time_zone(
    awkward_runs, name
):
    assert_matches_sql(name, *awkward_runs[name].result())
