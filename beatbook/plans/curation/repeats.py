"""Detect and deduplicate reports that were delivered or filed more than once."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns, quoted
from beatbook.functions.parsing import read_date
from beatbook.operators.joins import join_lookup
from beatbook.sources.folder import DataFolder
from beatbook.sources.schemas import cast_columns
from beatbook.sources.scratch import materialize, overwrite_table, create_scratch_dir

# Rows that match on all of these columns are treated as the same offence.
OFFENCE_KEY = (
    "occurred_date",
    "time_occ",
    "crm_cd",
    "lat",
    "lon",
    "vict_age",
    "vict_sex",
)


def deduplicate_reports(extracts: DataFrame) -> DataFrame:
    """Keep one intact raw row per report number, counting its ``copies`` and distinct ``versions``.

    Prefer the current extract, then the latest report date, then the row whose values sort first.
    Only the few duplicated report numbers are compared; all other rows skip that aggregation.
    """
    detail_columns = _detail_columns(extracts)
    duplicate_keys = _find_duplicate_report_numbers(extracts)
    unique_reports = join_lookup(extracts, duplicate_keys, ["dr_no"], "left_anti")

    report_day_expr = f"unix_date({read_date('date_rptd')})"
    sort_fields = [
        "IF(current_rows > 0, 0, 1) AS _extract_order",
        f"coalesce(-{report_day_expr}, 2147483647) AS _date_order",
        *(f"{name} IS NULL, {name}" for name in detail_columns),
        "IF(current_rows > 0, 'current', 'archive') AS source_extract",
    ]
    deduplicated = (
        _count_row_versions(extracts, duplicate_keys)
        .groupBy("dr_no")
        .agg(
            *to_aliased_columns(
                best=f"min(struct({', '.join(sort_fields)}))",
                copies="sum(archive_rows + current_rows)",
                versions="count(*)",
            )
        )
        .selectExpr(
            "* EXCEPT (best)",
            "best.source_extract",
            *(f"best.{c}" for c in detail_columns),
        )
    )
    return unique_reports.selectExpr("*", "1L AS copies", "1L AS versions").unionByName(
        deduplicated
    )


def compare_duplicate_reports(extracts: DataFrame) -> DataFrame:
    """Return per-extract row counts and conflicting columns for each duplicated report number."""
    diff_exprs = ", ".join(
        f"IF(min(coalesce({name}, '')) != max(coalesce({name}, '')), '{name.strip('`')}', NULL)"
        for name in _detail_columns(extracts)
    )
    return (
        _count_row_versions(extracts, _find_duplicate_report_numbers(extracts))
        .groupBy("dr_no")
        .agg(
            *to_aliased_columns(
                archive_rows="sum(archive_rows)",
                current_rows="sum(current_rows)",
                versions="count(*)",
                differing_columns=f"IF(count(*) > 1, concat_ws(',', {diff_exprs}), NULL)",
            )
        )
    )


def find_duplicate_filings(incidents: DataFrame) -> DataFrame:
    """Find offences that appear under more than one report number."""
    return (
        incidents.withColumnRenamed("date_occ", "occurred_date")
        .dropna(subset=["occurred_date", "time_occ", "crm_cd"])
        .groupBy(*OFFENCE_KEY)
        .agg(
            *to_aliased_columns(
                distinct_reports="count(DISTINCT dr_no)",
                first_dr_no="min(dr_no)",
                last_dr_no="max(dr_no)",
            )
        )
        .filter("distinct_reports > 1")
    )


def _detail_columns(extracts: DataFrame) -> list[str]:
    return [
        quoted(name)
        for name in extracts.columns
        if name not in ("source_extract", "dr_no")
    ]


def _find_duplicate_report_numbers(extracts: DataFrame) -> DataFrame:
    return materialize(
        extracts.groupBy("dr_no").count().filter("count > 1").select("dr_no")
    )


def _count_row_versions(extracts: DataFrame, report_numbers: DataFrame) -> DataFrame:
    """Count how often each distinct row of the given report numbers occurs in each extract."""
    return (
        join_lookup(extracts, report_numbers, ["dr_no"], "left_semi")
        .groupBy("dr_no", *_detail_columns(extracts))
        .agg(
            *to_aliased_columns(
                archive_rows="count_if(source_extract = 'archive')",
                current_rows="count_if(source_extract = 'current')",
            )
        )
    )


def deduplicate_incidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one typed row per report number, so that duplicate deliveries do not inflate counts."""
    deduplicated = cast_columns(
        deduplicate_reports(DataFolder(spark, data_dir).extracts())
    )
    stored = overwrite_table(
        deduplicated, out_dir or create_scratch_dir(spark, "deduplicated")
    )
    detail_columns = ("date_rptd", "weapon_used_cd", "case_status", "lat", "lon")
    return stored.select(
        "dr_no", "source_extract", *detail_columns, "copies", "versions"
    )


def reconcile_repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated report numbers and the columns in which their rows differ."""
    return compare_duplicate_reports(DataFolder(spark, data_dir).extracts())


def suspected_double_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offences that seem to have been filed more than once under different report numbers."""
    columns = ("dr_no", "date_occ", "time_occ", "crm_cd", "vict_age", "vict_sex")
    return find_duplicate_filings(
        DataFolder(spark, data_dir).located_incidents(*columns)
    )
