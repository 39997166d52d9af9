"""Export the curated incidents as CSV, with control totals to verify file integrity."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.sources.curated import write_by_year
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import create_scratch_dir

# Columns that would reveal corruption from quoting, trimming or encoding.
_FREE_TEXT_COLUMNS = (
    "time_occ",
    "crm_cd_desc",
    "mocodes",
    "premis_desc",
    "location_text",
    "cross_street",
)


def compute_control_totals(incidents: DataFrame) -> DataFrame:
    """Compute totals per report year that must match before and after an export."""
    text_length_expr = " + ".join(
        f"length(coalesce({name}, ''))" for name in _FREE_TEXT_COLUMNS
    )
    return incidents.groupBy(*to_aliased_columns(year="year(date_rptd)")).agg(
        *to_aliased_columns(
            row_count="count(*)",
            distinct_reports="count(DISTINCT dr_no)",
            first_date="min(date_rptd)",
            last_date="max(date_rptd)",
            age_sum="coalesce(sum(vict_age), 0)",
            text_chars=f"sum({text_length_expr})",
        )
    )


def export_incidents_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export incidents as CSV partitioned by report year, and return the files' control totals."""
    incidents = DataFolder(spark, data_dir).curated()
    exported = write_by_year(
        incidents, out_dir or create_scratch_dir(spark, "export"), "csv"
    )
    return compute_control_totals(exported)
