"""Monthly counts per area, refreshed incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.operators.frames import union_by_name
from beatbook.operators.joins import join_lookup
from beatbook.plans.changes.feed import CHANGE_ORDER, IS_WITHDRAWAL, deciding_updates
from beatbook.sources.batches import BatchStore
from beatbook.sources.folder import DataFolder
from beatbook.sources.schemas import ANALYSIS_TYPES, cast_columns
from beatbook.sources.scratch import create_scratch_dir

_GROUP = ("year", "month", "area")
_MEASURES = ("count_before", "removed", "added")
_COUNTS_SCHEMA = (
    "year int, month int, area int, "
    "count_before bigint, removed bigint, added bigint, count_after bigint"
)
_LATEST_UPDATES_SCHEMA = (
    "dr_no bigint, changed_at timestamp, update_id bigint, "
    "withdrawn boolean, date_rptd date, area int"
)


class MonthlyCountsTable:
    """Stored monthly counts, committed together with the latest applied update per report."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = BatchStore(spark, path)

    def create(self, incidents: DataFrame) -> None:
        """Write baseline counts of the extracted incidents, unless counts are already committed."""
        if not self.folder.committed():
            self.folder.write(
                0, "counts", _total(_to_count_deltas(incidents, "count_before"))
            )
            self.folder.commit(0)

    def refresh(self, incidents: DataFrame, updates: DataFrame) -> None:
        """Merge any subset of the feed, recounting only the reports that have been updated."""
        batch_id = self.folder.next_batch()
        changes = updates.selectExpr(
            "dr_no", *CHANGE_ORDER, f"{IS_WITHDRAWAL} AS withdrawn", "date_rptd", "area"
        )
        previous_updates = self.folder.read(
            "decided", _LATEST_UPDATES_SCHEMA, [batch_id - 1] if batch_id > 1 else []
        )
        latest_updates = deciding_updates(
            previous_updates.unionByName(cast_columns(changes, ANALYSIS_TYPES))
        )
        latest_updates = self.folder.write(batch_id, "decided", latest_updates)

        superseded = join_lookup(
            incidents, latest_updates.select("dr_no"), ["dr_no"], "left_semi"
        )
        deltas = [
            self.read().selectExpr(
                *_GROUP, "count_before", "0L AS removed", "0L AS added"
            ),
            _to_count_deltas(superseded, "removed"),
            _to_count_deltas(latest_updates.filter("NOT withdrawn"), "added"),
        ]
        self.folder.write(batch_id, "counts", _total(union_by_name(deltas)))
        self.folder.commit(batch_id)

    def read(self) -> DataFrame:
        """Return the counts from the last committed batch."""
        return self.folder.read(
            "counts", _COUNTS_SCHEMA, list(self.folder.committed())[-1:]
        )


def _to_count_deltas(reports: DataFrame, measure: str) -> DataFrame:
    """Return one row per report, with 1 for ``measure`` and 0 for the other measures."""
    delta_exprs = {name: f"{int(name == measure)}L" for name in _MEASURES}
    return reports.select(
        *to_aliased_columns(
            year="year(date_rptd)", month="month(date_rptd)", area="area", **delta_exprs
        )
    )


def _total(deltas: DataFrame) -> DataFrame:
    sum_exprs = {name: f"sum({name})" for name in _MEASURES}
    return (
        deltas.groupBy(*_GROUP)
        .agg(*to_aliased_columns(**sum_exprs, dated="count(year) > 0"))
        .filter("dated AND (count_before > 0 OR added > 0)")
        .selectExpr("* EXCEPT (dated)", "count_before - removed + added AS count_after")
    )


def refresh_month_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored monthly counts per area from the change feed."""
    data = DataFolder(spark, data_dir)
    incidents = data.incidents()
    counts = MonthlyCountsTable(
        spark, out_dir or create_scratch_dir(spark, "month-counts")
    )
    counts.create(incidents)
    counts.refresh(incidents, data.updates())
    return counts.read()
