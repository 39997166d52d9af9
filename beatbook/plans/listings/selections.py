"""Listings that apply a single filter or lookup join to the incidents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from beatbook.functions.codes import STREET, has_descent
from beatbook.operators.frames import count_by
from beatbook.operators.joins import join_lookup
from beatbook.operators.lookups import POINT_COLUMNS, join_assigned_stations
from beatbook.operators.nearest import find_nearest_candidates
from beatbook.operators.ranking import filter_group_minimum, top_k
from beatbook.sources.folder import DataFolder


def incidents_at_premises(
    spark: SparkSession, data_dir: str, premises: str = STREET
) -> DataFrame:
    """List the incidents whose premises description exactly matches the given value."""
    at_premises = col("premis_desc") == premises
    return DataFolder(spark, data_dir).incidents(
        "dr_no", "time_occ", "crm_cd", where=at_premises
    )


def incidents_with_status(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = ("ARREST", "CLOSED")
) -> DataFrame:
    """List the incidents whose case has one of the given statuses."""
    has_status = col("case_status").isin(*statuses)
    return DataFolder(spark, data_dir).incidents(
        "dr_no", "crm_cd", "case_status", where=has_status
    )


def victims_of_year(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """List the incidents reported in the given year that record the victim's descent."""
    data = DataFolder(spark, data_dir)
    return data.incidents(
        "dr_no", "date_rptd", "vict_descent", where=has_descent(), year=year
    )


def incidents_with_weapon_family(
    spark: SparkSession, data_dir: str, prefix: str = "1", width: int = 3
) -> DataFrame:
    """List the incidents whose weapon code has the given prefix and width (firearms by default)."""
    weapon_code = col("weapon_used_cd")
    in_family = weapon_code.startswith(prefix) & (length(weapon_code) == width)
    data = DataFolder(spark, data_dir)
    return data.incidents("dr_no", "weapon_used_cd", "weapon_desc", where=in_family)


def incidents_with_location(
    spark: SparkSession,
    data_dir: str,
    lat_range: Sequence[float] = (0, 90),
    lon_range: Sequence[float] = (-180, 0),
) -> DataFrame:
    """List the incidents with valid coordinates inside a bounding box."""
    in_bounds = col("lat").between(*lat_range) & col("lon").between(*lon_range)
    incidents = DataFolder(spark, data_dir).located_incidents("dr_no")
    return incidents.filter(in_bounds).select("dr_no", *POINT_COLUMNS)


def incidents_of_top_offences(
    spark: SparkSession, data_dir: str, offences: int = 3
) -> DataFrame:
    """List the incidents with the most frequent offence codes."""
    incidents = DataFolder(spark, data_dir).incidents(
        "crm_cd", "dr_no", where="crm_cd != ''"
    )
    top_offences = top_k(count_by(incidents, "crm_cd"), "incidents", "crm_cd", offences)
    return join_lookup(incidents, top_offences, ["crm_cd"], "left_semi")


def first_reports_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all reports from each area's earliest report date, to show when its records begin."""
    incidents = DataFolder(spark, data_dir).incidents("area", "date_rptd", "dr_no")
    return filter_group_minimum(
        incidents.filter("area IS NOT NULL"), "area", "date_rptd"
    )


def place_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each place and its incident count with every geocode row matching its coordinates."""
    data = DataFolder(spark, data_dir)
    geocoded_places = join_lookup(
        data.geocodes(),
        count_by(data.located_incidents(), *POINT_COLUMNS),
        POINT_COLUMNS,
    )
    return geocoded_places.select(*POINT_COLUMNS, "incidents", "zipcode", "zip")


def place_assigned_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each place with the stations of the areas that its incidents were filed under."""
    data = DataFolder(spark, data_dir)
    places = count_by(data.located_incidents("area"), *POINT_COLUMNS, "area")
    assignments = join_assigned_stations(places, data.located_stations())
    return assignments.select(*places.columns, "station_id", "division", "distance_km")


def place_nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each place with its nearest stations, including ties."""
    data = DataFolder(spark, data_dir)
    places = count_by(data.located_incidents(), *POINT_COLUMNS)
    candidates = find_nearest_candidates(
        places, data.located_stations(), sql_type="float"
    )
    rank_expr = "rank() OVER (PARTITION BY lat, lon ORDER BY distance_km)"
    return (
        candidates.selectExpr("*", f"{rank_expr} AS rank")
        .filter("rank = 1")
        .drop("rank")
    )
