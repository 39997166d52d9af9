"""Tests for applying the change feed: out-of-order updates, idempotency and failure recovery."""

from datetime import timedelta

import pytest

from beatbook.plans.changes.history import incident_version_history, reports_as_of
from beatbook.plans.changes.month_counts import MonthlyCountsTable, refresh_month_counts
from beatbook.plans.changes.upsert import IncidentTable, split_by_publication_time
from beatbook.sources.folder import DataFolder
from beatbook.sources.schemas import REPORT_COLUMNS, cast_columns
from tests.city import FEED_START, to_arrow_table, report, update, write_city_tables
from tests.support import assert_same_rows, collect_sorted_rows


def create_updates_df(spark, *updates):
    return spark.createDataFrame(to_arrow_table("incident_updates", updates))


@pytest.fixture
def table(spark, tmp_path):
    reports = to_arrow_table(
        "incidents_archive", [report(1), report(1), report(2), report(3), report(3)]
    )
    incident_table = IncidentTable(spark, str(tmp_path))
    incident_table.create(cast_columns(spark.createDataFrame(reports)))
    return incident_table


def test_stale_updates_do_not_overwrite_rows_or_undo_deletes(spark, table):
    newer_df = create_updates_df(
        spark, update(20, "amend", 5, 1, case_status=None), update(21, "withdraw", 5, 2)
    )
    older_df = create_updates_df(
        spark,
        update(19, "amend", 5, 1),
        update(30, "amend", 4, 2),
        update(9, "new", 1, 4),
    )
    for updates_df in (newer_df, older_df, newer_df):
        table.merge(updates_df)
    assert set(table.read().columns) == {*REPORT_COLUMNS, "update_id"}
    assert collect_sorted_rows(table.read(), "dr_no", "case_status", "update_id") == [
        (1, None, 20),
        (3, "OPEN", None),
        (3, "OPEN", None),
        (4, "OPEN", 9),
    ]


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, table, monkeypatch
):
    updates_df = create_updates_df(spark, update(1, "withdraw", 1, 1))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table.changes.folder, "commit", raise_interrupt)
        table.merge(updates_df)
    assert table.read().count() == 5
    table.merge(updates_df)
    assert collect_sorted_rows(table.read(), "dr_no") == [(2,), (3,), (3,)]


def test_out_of_order_and_replayed_batches_match_single_refresh(
    spark, awkward_dir, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    counts_table = MonthlyCountsTable(spark, str(tmp_path))
    counts_table.create(data.incidents())
    first_batch_df, second_batch_df = split_by_publication_time(data.updates(), 2)
    assert first_batch_df.count() + second_batch_df.count() == data.updates().count()
    for updates_df in (second_batch_df, first_batch_df, second_batch_df):
        counts_table.refresh(data.incidents(), updates_df)
    assert_same_rows(counts_table.read(), refresh_month_counts(spark, awkward_dir))


def test_reports_as_of_returns_point_in_time_snapshots(spark, tmp_path):
    updates = [
        update(1, "new", 1, 7),
        update(2, "amend", 2, 7, case_status="ARREST"),
        update(3, "amend", 2, 7, case_status="CLOSED"),
        update(4, "withdraw", 3, 7),
        update(5, "amend", 4, 7, case_status="REOPENED"),
    ]
    history_dir = str(tmp_path / "history")
    incident_version_history(
        spark, write_city_tables(tmp_path, incident_updates=updates), history_dir
    )
    timestamps = [FEED_START + timedelta(hours=hours) for hours in range(5)]
    snapshots = [
        reports_as_of(spark, history_dir, timestamp) for timestamp in timestamps
    ]
    assert set(REPORT_COLUMNS) <= set(snapshots[0].columns)
    statuses = [
        [row.case_status for row in snapshot_df.collect()] for snapshot_df in snapshots
    ]
    assert statuses == [[], ["OPEN"], ["CLOSED"], [], ["REOPENED"]]
