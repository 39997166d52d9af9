"""Upsert the change feed into the curated incidents."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators.frames import run_concurrently
from beatbook.operators.joins import join_lookup
from beatbook.plans.changes.feed import IS_WITHDRAWAL, deciding_updates
from beatbook.sources.batches import BatchStore, MergeTable
from beatbook.sources.folder import DataFolder
from beatbook.sources.schemas import CURATED_SCHEMA, REPORT_COLUMNS, cast_columns
from beatbook.sources.scratch import create_scratch_dir

_CHANGE_SCHEMA = (
    f"update_id bigint, change_type string, changed_at timestamp, {CURATED_SCHEMA}"
)


class IncidentTable:
    """Merge-on-read table of curated incidents: an immutable base plus each report's latest update.

    A merge writes only its own batch, regardless of base size, and is visible only once committed.
    Withdrawals are kept as tombstones, so a late-arriving older update cannot restore a report.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.base = BatchStore(spark, f"{path}/base")
        self.changes = MergeTable(
            spark, f"{path}/changes", _CHANGE_SCHEMA, deciding_updates
        )

    def create(self, incidents: DataFrame) -> None:
        """Write the curated incidents as the base, unless one is already committed."""
        if not self.base.committed():
            self.base.write(0, "rows", incidents)
            self.base.commit(0)

    def merge(self, updates: DataFrame) -> None:
        """Apply raw updates. Merges are idempotent, and batches may arrive in any order."""
        changes = updates.selectExpr(
            "update_id", "change_type", "changed_at", *REPORT_COLUMNS
        )
        self.changes.add(cast_columns(changes).fillna({"change_type": ""}))

    def read(self) -> DataFrame:
        """Return the current rows, each with its latest ``update_id`` (null if unchanged)."""
        changed_keys = self.changes.read_unmerged().select("dr_no")
        base = self.base.read("rows", CURATED_SCHEMA)
        unchanged = join_lookup(base, changed_keys, ["dr_no"], "left_anti")
        upserts = (
            self.changes.read()
            .filter(f"NOT {IS_WITHDRAWAL}")
            .drop("change_type", "changed_at")
        )
        return unchanged.unionByName(upserts, allowMissingColumns=True)


def split_by_publication_time(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog of updates into at most ``num_batches`` equal publication time intervals."""
    if num_batches < 1:
        raise ValueError("At least one batch is needed.")
    epoch_expr = "unix_seconds(published_at)"
    min_epoch, max_epoch = updates.selectExpr(
        f"min({epoch_expr})", f"max({epoch_expr})"
    ).first()
    if min_epoch is None:
        return []
    interval_seconds = (max_epoch - min_epoch) // num_batches + 1
    return [
        updates.filter(
            f"published_at >= timestamp_seconds({start}) "
            f"AND published_at < timestamp_seconds({start + interval_seconds})"
        )
        for start in range(min_epoch, max_epoch + 1, interval_seconds)
    ]


def upsert_incident_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Write the curated incidents, merge the change feed in batches, and return the merged rows."""
    data = DataFolder(spark, data_dir)
    table = IncidentTable(spark, out_dir or create_scratch_dir(spark, "incidents"))

    def merge_feed() -> None:
        for updates in split_by_publication_time(data.updates(), batches):
            table.merge(updates)

    run_concurrently(spark, lambda: table.create(data.curated()), merge_feed)
    detail_columns = (
        "date_rptd",
        "area",
        "weapon_used_cd",
        "case_status",
        "lat",
        "lon",
    )
    return cast_columns(
        table.read().select("dr_no", *detail_columns, "update_id"), {"area": "int"}
    )
