"""Distances from incidents to their area's assigned station and to the nearest station.

Individual distances are 32-bit floats, so ties between stations are determined at that precision.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from beatbook.functions import to_aliased_columns
from beatbook.operators.lookups import POINT_COLUMNS, join_assigned_stations
from beatbook.operators.nearest import find_nearest_candidates
from beatbook.operators.ranking import (
    filter_group_minimum,
    filter_weighted_group_minimum,
)
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import checkpoint

_MEASURES = {
    "average_distance": "sum(double(distance_km) * copies) / sum(copies)",
    "total_crimes": "sum(copies)",
}


def assigned_pairs(
    incidents: DataFrame, stations: DataFrame, strategy: str | None = None
) -> DataFrame:
    """Join incidents to their area's stations, returning report year, division and distance."""
    return join_assigned_stations(incidents, stations, strategy).selectExpr(
        "year(date_rptd) AS year", "division", "distance_km", "1L AS copies"
    )


def join_nearest_stations(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Return report year, division and distance for each report number's nearest stations.

    Tied stations and duplicate rows are all counted in ``copies``. Rows beyond the minimum
    distance for their report number are excluded.
    """
    pairs = find_nearest_candidates(incidents, stations, sql_type="float").selectExpr(
        "dr_no", "year(date_rptd) AS year", "division", "distance_km", "1L AS copies"
    )
    return filter_weighted_group_minimum(pairs, "dr_no", "distance_km")


def aggregate_pairs(pairs: DataFrame) -> DataFrame:
    """Pre-aggregate pairs to a mean distance and count per year and division, for either report."""
    agg_columns = to_aliased_columns(
        distance_km=_MEASURES["average_distance"], copies="sum(copies)"
    )
    return pairs.groupBy("year", "division").agg(*agg_columns)


def distance_by_year(pairs: DataFrame) -> DataFrame:
    """Return the mean distance and pair count per report year, sorted by year."""
    return pairs.groupBy("year").agg(*to_aliased_columns(**_MEASURES)).orderBy("year")


def distance_by_division(pairs: DataFrame) -> DataFrame:
    """Return the mean distance and pair count per division, sorted by descending count."""
    report = pairs.groupBy("division").agg(*to_aliased_columns(**_MEASURES))
    return report.orderBy(desc("total_crimes"), "division")


def distance_by_year_and_by_division(pairs: DataFrame) -> DataFrame:
    """Compute both reports in one pass using grouping sets, labelled by the ``report`` column."""
    report_type = "IF(grouping(year) = 0, 'by_year', 'by_division')"
    return (
        pairs.groupingSets([["year"], ["division"]], "year", "division")
        .agg(*to_aliased_columns(report=report_type, **_MEASURES))
        .select("report", "year", "division", *_MEASURES)
        .orderBy(desc("report"), "year", desc("total_crimes"), "division")
    )


def assigned_firearm_pairs(data: DataFolder, strategy: str | None = None) -> DataFrame:
    """Load firearm incidents from ``data`` and apply ``assigned_pairs``."""
    incidents = data.firearm_incidents("area", "date_rptd")
    return assigned_pairs(incidents, data.located_stations(), strategy)


def nearest_firearm_pairs(data: DataFolder) -> DataFrame:
    """Load firearm incidents from ``data`` and apply ``join_nearest_stations``."""
    return join_nearest_stations(
        data.firearm_incidents("dr_no", "date_rptd"), data.located_stations()
    )


def assigned_distance_by_year(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Report firearm incident counts and mean distance to the assigned station by year."""
    return distance_by_year(
        assigned_firearm_pairs(DataFolder(spark, data_dir, curated_dir))
    )


def assigned_distance_by_division(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Report firearm incident counts and mean distance to the assigned station by division."""
    return distance_by_division(
        assigned_firearm_pairs(DataFolder(spark, data_dir, curated_dir))
    )


def assigned_distance_hinted(
    spark: SparkSession,
    data_dir: str,
    strategy: str = "broadcast",
    curated_dir: str | None = None,
) -> DataFrame:
    """Produce both assigned-station reports in one run, using the given station join strategy."""
    data = DataFolder(spark, data_dir, curated_dir)
    return distance_by_year_and_by_division(assigned_firearm_pairs(data, strategy))


def nearest_distance_by_year(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Report firearm incident counts and mean distance to the nearest station by year."""
    return distance_by_year(
        nearest_firearm_pairs(DataFolder(spark, data_dir, curated_dir))
    )


def nearest_distance_by_division(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Report firearm incident counts and mean distance by the nearest station's division."""
    return distance_by_division(
        nearest_firearm_pairs(DataFolder(spark, data_dir, curated_dir))
    )


def incident_assigned_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each firearm incident with its area's stations and the distance to each."""
    data = DataFolder(spark, data_dir)
    detail_columns = ("weapon_used_cd", "area", "location_text")
    incidents = data.firearm_incidents("dr_no", "date_rptd", *detail_columns)
    return join_assigned_stations(incidents, data.located_stations()).selectExpr(
        "dr_no",
        "date_rptd AS report_date",
        *detail_columns,
        "station_id",
        "division",
        "station_location",
        "distance_km",
    )


def incident_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station for every report number with valid coordinates, keeping ties."""
    data = DataFolder(spark, data_dir)
    incidents = data.located_incidents("dr_no").select("dr_no", *POINT_COLUMNS)
    pairs = checkpoint(
        find_nearest_candidates(incidents, data.located_stations(), sql_type="float")
    )
    return filter_group_minimum(pairs, "dr_no", "distance_km")
