"""Check that streaming results are independent of micro-batch boundaries and restarts."""

import math
import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from beatbook import cli
from beatbook.operators import nearest
from beatbook.sources.batches import MergeTable
from beatbook.sources.folder import DataFolder
from beatbook.streaming import reports, updates
from beatbook.streaming.closest import closest_pair_changes
from beatbook.streaming.runner import (
    report_stream,
    run_merge_stream,
    sum_by,
    update_stream,
)
from tests.city import (
    CSV_HEADER,
    FEED_START,
    to_arrow_table,
    report,
    station,
    update,
    write_city_tables,
    write_csv_file,
)
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    vincenty_km,
)

SECONDS_PER_YEAR = 365 * 86_400
PAIR_SCHEMA = "dr_no bigint, division string, distance_km double"


@pytest.fixture
def deliver(spark, tmp_path):
    """Yield a function that runs a job once per input batch. The last checkpoint commit is deleted
    between runs to simulate a crash after the write, forcing the next run to replay that batch.
    Each file's modification time is set one year earlier than the previous file's.
    """

    def run_batches(job, batches, *lookups):
        is_update_feed = "update_id" in batches[0][0]
        table_name = "incident_updates" if is_update_feed else "incidents_current"
        inbox = tmp_path / "inbox"
        out_dir = tmp_path / "out"
        inbox.mkdir()
        for batch_id, rows in enumerate(batches):
            delete_batch_commit(out_dir, batch_id - 1)
            pq.write_table(
                to_arrow_table(table_name, rows), inbox / f"{batch_id}.parquet"
            )
            os.utime(
                inbox / f"{batch_id}.parquet",
                (0, time.time() - batch_id * SECONDS_PER_YEAR),
            )
            stream = (update_stream if is_update_feed else report_stream)(
                spark, str(inbox)
            )
            result_df = job(stream, *lookups, str(out_dir))
        return result_df

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_batches


def delete_batch_commit(out_dir: Path, batch_id: int) -> None:
    for commit_file in (out_dir / "checkpoint" / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.fixture
def lookups(spark, tmp_path):
    data_dir = write_city_tables(
        tmp_path / "lookups",
        geocodes=[
            {"lat": "37", "lon": "-112", "zipcode": code} for code in ("01", "01-5")
        ],
        zip_income=[{"zip_code": "01", "estimated_median_income": "$9,500"}],
        stations=[
            station(1, "1", "SOUTH", 37.0, -112),
            station(2, "2", "NORTH", 38.0, -112),
        ],
    )
    return DataFolder(spark, data_dir)


def test_ingest_appends_each_row_exactly_once(deliver):
    ingested_df = deliver(
        reports.stream_ingest, [[report(1), report(1)], [report(2, lat="?")]]
    )
    assert collect_sorted_rows(ingested_df, "dr_no", "area", "lat") == [
        *[(1, "01", 37.0)] * 2,
        (2, "01", None),
    ]


def test_cli_csv_ingest_is_idempotent_on_restart(spark, tmp_path):
    for dr_no in (1, 2):
        write_csv_file(
            tmp_path / "inbox" / f"{dr_no}.csv", CSV_HEADER, [report(dr_no).values()]
        )
    command = [
        "stream_ingest",
        "--inbox-dir",
        f"{tmp_path}/inbox",
        "--out-dir",
        f"{tmp_path}/out",
    ]
    for _ in range(2):
        cli.main([*command, "--file-format", "csv", "--files-per-batch", "1"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/incidents"), "dr_no"
    ) == [(1,), (2,)]
    assert (tmp_path / "out" / "checkpoint" / "commits" / "1").exists()


def test_active_stream_processes_new_files_until_stopped(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    stream = report_stream(spark, str(inbox))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            reports.stream_ingest, stream, str(tmp_path / "out"), every="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            # Spark ignores hidden files, so write then rename to avoid exposing a partial file.
            pq.write_table(
                to_arrow_table("incidents_current", [report(1)]), inbox / ".upload"
            )
            (inbox / ".upload").rename(inbox / "1.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "dr_no") == [(1,)]


def test_top_months_drops_outranked_month(deliver):
    def make_reports(*months):
        return [report(1, date_rptd=f"{month}/1/2021") for month in months]

    batches = [make_reports(1, 2, 2, 3, 3, 4, 4), make_reports(1, 1, 13)]
    ranking_df = deliver(reports.stream_top_months, batches)
    assert collect_sorted_rows(ranking_df, "rank", "month", "crime_total") == [
        (1, 1, 3),
        (2, 4, 2),
        (3, 3, 2),
    ]


def test_street_reports_are_deduplicated_per_group(deliver):
    first = [report(1), report(1), report(2, premis_desc="PARK")]
    second = [report(1), report(1, time_occ=None), report(3, date_occ="3/15/2015")]
    assert collect_sorted_rows(
        deliver(reports.stream_street_dayparts, [first, second])
    ) == [
        (date(2015, 3, 9), "morning", 2),
        (date(2015, 3, 9), "night", 1),
    ]


def test_descent_counts_accumulate_across_batches(deliver, lookups):
    batches = [
        [report(1), report(2, lat="38")],
        [report(1), report(3, vict_descent="")],
    ]
    counts_df = deliver(
        reports.stream_descent_by_income, batches, lookups.geocodes(), lookups.incomes()
    )
    assert collect_sorted_rows(counts_df) == [
        (2015, "highest", "White", 4),
        (2015, "lowest", "White", 4),
    ]


@pytest.mark.parametrize("short_list", [256, 1])
def test_closer_match_retracts_earlier_pairs_for_report(
    deliver, lookups, monkeypatch, short_list
):
    monkeypatch.setattr(nearest, "SHORTLISTED_STATIONS", short_list)
    first = [report(1, lat="37.8"), report(2, lat="37.1")]
    second = [report(1, lat="37.1"), report(2, lat="37.1"), report(2, lat="37.3")]
    stats_df = deliver(
        reports.stream_nearest_distance, [first, second], lookups.located_stations()
    )
    assert collect_sorted_rows(stats_df) == [
        ("SOUTH", pytest.approx(vincenty_km(37, -112, 37.1, -112)), 3)
    ]


def test_ties_duplicates_and_nulls_are_counted_and_retracted_together(
    spark, deliver, tmp_path
):
    sites = [
        (1, "SOUTH", 37.0),
        (2, None, 37.0),
        (3, "NORTH", 38.0),
        (4, "NORTH", 38.0),
    ]
    stations = [
        station(station_id, "1", division, lat, -112)
        for station_id, division, lat in sites
    ]
    data_folder = DataFolder(
        spark, write_city_tables(tmp_path / "city", stations=stations)
    )

    def make_reports(dr_no, *lats):
        return [report(dr_no, lat=lat) for lat in lats]

    batches = [
        make_reports(1, "37.8", "37.8", "37.3")
        + make_reports(None, "37.3")
        + make_reports(2, "37.8"),
        make_reports(1, "37.8")
        + make_reports(None, "37.3", "37.4")
        + make_reports(2, "37.3"),
        make_reports(1, None, "0", "?"),
        make_reports(1, "37.1", "37.8")
        + make_reports(None, "37.8")
        + make_reports(2, "37.8"),
    ]
    stats_df = deliver(
        reports.stream_nearest_distance, batches, data_folder.located_stations()
    )
    south_km = vincenty_km(37, -112, 37.1, -112)
    north_km = vincenty_km(38, -112, 37.8, -112)
    assert collect_sorted_rows(stats_df) == [
        (None, pytest.approx(south_km), 1),
        ("NORTH", pytest.approx(north_km), 6),
        ("SOUTH", pytest.approx(south_km), 1),
    ]


def test_closest_pairs_preserve_exact_values_and_drop_null_or_nan_distances(
    spark, tmp_path
):
    valid_rows = [
        (1, None, 0.1 + 0.2),
        (2, "", 5e-324),
        (3, '"Ö", \\\n🚓', 1 / 3),
        (4, "null", 2.0),
    ]
    invalid_rows = [
        (4, "A", None),
        (4, "A", math.nan),
        (5, "A", None),
        (6, "A", math.nan),
    ]
    create_df(spark, PAIR_SCHEMA, valid_rows + invalid_rows).write.parquet(
        str(tmp_path / "inbox")
    )
    pairs_df = spark.readStream.schema(PAIR_SCHEMA).parquet(str(tmp_path / "inbox"))
    changes_df = closest_pair_changes(pairs_df)
    merge_fn = sum_by("division", "distance_km")
    totals = MergeTable(spark, str(tmp_path / "totals"), changes_df.schema, merge_fn)
    run_merge_stream(totals, changes_df, str(tmp_path))
    assert collect_sorted_rows(totals.read()) == [
        (division, km, 1) for _, division, km in valid_rows
    ]


def test_stateful_pandas_udf_receives_only_key_and_one_column(spark, tmp_path):
    pairs_df = spark.readStream.schema(PAIR_SCHEMA).parquet(str(tmp_path))
    assert re.search(
        r"InPandasWithState\s+Input \[2\]",
        get_physical_plan(closest_pair_changes(pairs_df)),
    )


def test_late_report_merges_two_episodes(deliver):
    def make_reports(*days, **fields):
        return [report(1, date_occ=f"1/{day}/2021", **fields) for day in days]

    batches = [make_reports(1, 2, 16, 17, 25, 25), make_reports(9, weapon_used_cd=None)]
    assert collect_sorted_rows(deliver(reports.stream_place_episodes, batches)) == [
        (37.0, -112.0, date(2021, 1, 1), date(2021, 1, 17), 5, 4)
    ]


def test_latest_version_uses_event_time_not_arrival_order(deliver):
    first = [update(3, "withdraw", 9, 1), update(4, "withdraw", 1, 2)]
    second = [update(2, "amend", 5, 1), *first, update(5, "amend", 2, 2, area="x")]
    latest_df = deliver(updates.stream_latest_version, [first, second])
    assert collect_sorted_rows(latest_df.drop("changed_at")) == [
        (1, 3, True, None, None, None, 2),
        (2, 5, False, date(2015, 3, 14), None, "OPEN", 2),
    ]


def test_late_update_revises_its_four_sliding_windows(deliver):
    first = [update(1, "new", 6, 1), update(2, "amend", 6, 1)]
    second = [update(3, "new", 5.9, 2, weapon_used_cd=None), first[0]]
    windows = (
        deliver(updates.stream_area_windows, [first, second]).toArrow().to_pylist()
    )
    hour = timedelta(hours=1)
    assert {
        (row["window_start"] - FEED_START)
        / hour: (row["new_reports"], row["firearm_reports"])
        for row in windows
    } == {-18: (1, 0), -12: (2, 1), -6: (2, 1), 0: (2, 1), 6: (1, 1)}


def test_quick_amendments_match_once_regardless_of_arrival_order(deliver):
    first = [
        update(1, "amend", 178, 1),
        update(2, "new", 0, 2),
        update(3, "amend", 0, 2),
    ]
    second = [update(4, "new", 10, 1), update(5, "withdraw", 1, 2), *first]
    second += [update(6, "amend", 178.001, 1), update(7, "amend", 9.999, 1)]
    assert collect_sorted_rows(
        deliver(updates.stream_quick_amendments, [first, second])
    ) == [
        (2, 3, 2, "amend", 0),
        (2, 5, 2, "withdraw", 3600),
        (4, 1, 1, "amend", 168 * 3600),
    ]


def get_local_io_bytes(spark) -> tuple[int, int]:
    """Return the cumulative bytes Spark has read from and written to the local filesystem."""
    fs_stats = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    context_stats = (
        spark._jvm.org.apache.hadoop.fs.FileContext.getAllStatistics().values()
    )
    return (
        fs_stats.getLong("bytesRead")
        + sum(stats.getBytesRead() for stats in context_stats),
        fs_stats.getLong("bytesWritten")
        + sum(stats.getBytesWritten() for stats in context_stats),
    )


@pytest.mark.parametrize("table", ["incidents_current", "incident_updates"])
def test_io_per_batch_stays_bounded_over_forty_batches(spark, tmp_path, lookups, table):
    inbox = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")
    inbox.mkdir()
    if table == "incident_updates":
        job = partial(updates.stream_quick_amendments, update_stream(spark, str(inbox)))
    else:
        stream = report_stream(spark, str(inbox))
        job = partial(
            reports.stream_nearest_distance, stream, lookups.located_stations()
        )

    def make_row(row_id: int) -> dict:
        kind = "amend" if row_id % 2 else "new"
        return update(row_id, kind, row_id / 1000, row_id // 2, lat=f"37.{row_id}")

    cumulative_io = []
    with settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ), ThreadPoolExecutor() as pool:
        future = pool.submit(job, out_dir, every="0 seconds")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for batch_id in range(40):
                rows = [
                    make_row(row_id)
                    for row_id in range(100 * batch_id, 100 * batch_id + 100)
                ]
                pq.write_table(to_arrow_table(table, rows), inbox / ".upload")
                (inbox / ".upload").rename(inbox / f"{batch_id}.parquet")
                query.processAllAvailable()
                cumulative_io.append(get_local_io_bytes(spark))
        finally:
            query.stop()
    io_per_batch = np.diff(cumulative_io, axis=0)
    early_io = np.median(io_per_batch[:5], axis=0)
    late_io = np.median(io_per_batch[-5:], axis=0)
    assert early_io.all() and (late_io < 1.2 * early_io).all()
    count_expr = (
        "count(*) * 2" if table == "incident_updates" else "sum(total_crimes) * 2"
    )
    assert future.result().selectExpr(count_expr).first()[0] == 4000
