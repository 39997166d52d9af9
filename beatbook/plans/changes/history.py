"""Version history (SCD Type 2) of changed reports, for reproducing past results."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatbook.functions import to_aliased_columns
from beatbook.operators.ordering import with_window_columns
from beatbook.plans.changes.feed import CHANGE_ORDER, IS_WITHDRAWAL
from beatbook.sources.folder import DataFolder
from beatbook.sources.schemas import DETAIL_COLUMNS, REPORT_COLUMNS, cast_columns
from beatbook.sources.scratch import overwrite_table, create_scratch_dir

_VERSION_EXPRS = {
    "update_id": "update_id",
    "dr_no": "dr_no",
    "version": "int(versions_so_far)",
    "valid_from": "changed_at",
    "valid_to": "next_changed_at",
    "state": """CASE WHEN next_withdraws THEN 'withdrawn'
                     WHEN NOT next_withdraws THEN 'superseded' ELSE 'current' END""",
}


def build_history(updates: DataFrame) -> DataFrame:
    """Return one typed row per version, valid from its change (inclusive) to the next (exclusive)."""
    timeline = updates.select("dr_no", "change_type", *CHANGE_ORDER).distinct()
    ordered_changes = with_window_columns(
        timeline,
        groups=["dr_no"],
        order=CHANGE_ORDER,
        running={"versions_so_far": ("sum", f"int(NOT {IS_WITHDRAWAL})")},
        following={"next_changed_at": "changed_at", "next_withdraws": IS_WITHDRAWAL},
    )
    versions = ordered_changes.filter(f"NOT {IS_WITHDRAWAL}").select(
        *to_aliased_columns(**_VERSION_EXPRS)
    )
    # Only the narrow timeline is sorted; the wide rows are shuffled once, by their unique id.
    payloads = updates.select("update_id", *DETAIL_COLUMNS).dropDuplicates(
        ["update_id"]
    )
    return versions.join(cast_columns(payloads), "update_id")


def incident_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each changed report with its validity interval."""
    history = build_history(DataFolder(spark, data_dir).updates())
    stored = overwrite_table(history, out_dir or create_scratch_dir(spark, "history"))
    return stored.select(*_VERSION_EXPRS, "case_status", "date_rptd")


def reports_as_of(
    spark: SparkSession, history_dir: str, instant: datetime
) -> DataFrame:
    """Read a point-in-time snapshot of the changed reports from a stored history.

    Reports that were withdrawn or not yet changed at ``instant`` are omitted. A naive datetime is
    treated as UTC.
    """
    instant = instant.replace(tzinfo=instant.tzinfo or timezone.utc)
    start = col("valid_from")
    end = col("valid_to")
    is_effective = (start <= instant) & (end.isNull() | (end > instant))
    versions = spark.read.parquet(history_dir).filter(is_effective)
    return versions.select(
        *REPORT_COLUMNS, "update_id", "version", "valid_from", "valid_to"
    )


def feed_as_of(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2024, 3, 1, tzinfo=timezone.utc),
    out_dir: str | None = None,
) -> DataFrame:
    """Write the change feed's version history, and return the reports as of ``instant``."""
    history_dir = out_dir or create_scratch_dir(spark, "history")
    incident_version_history(spark, data_dir, history_dir)
    return reports_as_of(spark, history_dir, instant)
