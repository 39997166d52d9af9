"""Row-level listings that show how each field is parsed or derived."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.functions.codes import day_part, descent_label
from beatbook.functions.geodesy import geodesic_km, position, project_to_surface
from beatbook.functions.parsing import read_dollars, read_text
from beatbook.operators.frames import select_by_position
from beatbook.operators.joins import join_lookup
from beatbook.operators.lookups import POINT_COLUMNS
from beatbook.operators.proximity import with_position
from beatbook.sources.curated import write_table
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import create_scratch_dir


def appended_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw rows of both extracts, unioned by column position."""
    return DataFolder(spark, data_dir).extracts()


def case_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's offence, address and status with readable column names."""
    return (
        DataFolder(spark, data_dir)
        .incidents()
        .select(
            *to_aliased_columns(
                report_number="dr_no",
                offence="crm_cd_desc",
                address="location_text",
                is_open="case_status = 'OPEN'",
            )
        )
    )


def times_and_premises(
    spark: SparkSession,
    data_dir: str,
    time_position: int = 3,
    premises_position: int = 15,
) -> DataFrame:
    """List each report's time and premises, selecting the columns by zero-based position."""
    incidents = DataFolder(spark, data_dir).incidents()
    return select_by_position(
        incidents, dr_no=0, time_occ=time_position, premises=premises_position
    )


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each incident's report and occurrence dates, parsed from month/day/year strings."""
    return DataFolder(spark, data_dir).incidents("dr_no", "date_rptd", "date_occ")


def parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's area, victim age and coordinates as numbers."""
    return DataFolder(spark, data_dir).incidents(
        "dr_no", "area", "vict_age", *POINT_COLUMNS
    )


def report_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the year and month under which each report is counted."""
    incidents = DataFolder(spark, data_dir).incidents("dr_no", "date_rptd")
    return incidents.select(
        "dr_no", *to_aliased_columns(year="year(date_rptd)", month="month(date_rptd)")
    )


def report_day_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's occurrence time with its time-of-day bucket."""
    incidents = DataFolder(spark, data_dir).incidents("dr_no", "time_occ")
    return incidents.select("*", *to_aliased_columns(day_split=day_part()))


def report_descents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's descent code with its label."""
    incidents = DataFolder(spark, data_dir).incidents("dr_no", "vict_descent")
    return incidents.select("*", *to_aliased_columns(victim_descent=descent_label()))


def distances_from_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each geolocated report's distance from the overall centroid, to spot bad coordinates."""
    incidents = with_position(DataFolder(spark, data_dir).located_incidents("dr_no"))
    centroid = incidents.selectExpr(
        f"{project_to_surface(*(f'sum(position.{axis})' for axis in 'xyz'))} AS at"
    )
    centroid = centroid.selectExpr(position("at.lat", "at.lon")).scalar()
    return incidents.withColumn("centre", centroid).select(
        "dr_no",
        *POINT_COLUMNS,
        *to_aliased_columns(distance_km=geodesic_km("position", "centre")),
    )


def parsed_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each geocode row with its numeric coordinates and its ZIP code without the suffix."""
    return (
        DataFolder(spark, data_dir).geocodes().select(*POINT_COLUMNS, "zipcode", "zip")
    )


def geocode_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each geocoded point with its ZIP code's income, as raw text and in whole dollars."""
    data = DataFolder(spark, data_dir)
    income_column = "estimated_median_income"
    incomes = data.table("zip_income").select(
        *to_aliased_columns(
            zip="zip_code",
            income_text=read_text(income_column),
            income=read_dollars(income_column),
        )
    )
    return join_lookup(data.geocodes().drop("zipcode"), incomes, ["zip"])


def export_geocodes_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned geocode lookup as CSV with a header, then read it back and return it."""
    out_dir = out_dir or create_scratch_dir(spark, "geocodes")
    return write_table(parsed_geocodes(spark, data_dir), out_dir, "csv")
