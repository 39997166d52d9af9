"""Basic aggregations and rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from beatbook.functions import to_aliased_columns
from beatbook.functions.codes import method_codes
from beatbook.operators.frames import count_by
from beatbook.operators.joins import join_preaggregated
from beatbook.operators.lookups import POINT_COLUMNS
from beatbook.operators.nearest import join_every_station
from beatbook.operators.ranking import top_k, top_n_per_group
from beatbook.plans.reports.months import create_incidents_view
from beatbook.plans.trends.delay import DELAY_DAYS
from beatbook.sources.folder import DataFolder

STATUS_PER_YEAR_STATEMENT = """
SELECT `Report Year` AS year, case_status, count(*) AS incidents
FROM (SELECT year(date_rptd) AS `Report Year`, case_status FROM incidents)
GROUP BY `Report Year`, case_status
"""

TOP_OFFENCES_STATEMENT = """
SELECT *
FROM (
    SELECT premis_desc, crm_cd, count(*) AS incidents,
           row_number() OVER (PARTITION BY premis_desc ORDER BY count(*) DESC, crm_cd) AS rank
    FROM incidents
    WHERE premis_desc IS NOT NULL AND crm_cd IS NOT NULL
    GROUP BY premis_desc, crm_cd
)
WHERE rank <= :offences
"""


def offences_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by area and offence."""
    return count_by(
        DataFolder(spark, data_dir).incidents("area", "crm_cd"), "area", "crm_cd"
    )


def mean_delay_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and mean reporting delay in days for each area."""
    incidents = DataFolder(spark, data_dir).incidents("area", "date_rptd", "date_occ")
    agg_columns = to_aliased_columns(
        mean_days=f"avg({DELAY_DAYS})", incidents="count(*)"
    )
    return incidents.groupBy("area").agg(*agg_columns)


def method_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per method code, pre-aggregating so each distinct list is split only once."""
    code_list_counts = count_by(
        DataFolder(spark, data_dir).incidents("mocodes"), "mocodes"
    )
    codes = code_list_counts.selectExpr(
        f"explode({method_codes()}) AS code", "incidents"
    )
    return codes.groupBy("code").agg(*to_aliased_columns(incidents="sum(incidents)"))


def geocode_matches_per_zip(
    spark: SparkSession, data_dir: str, strategy: str = "merge"
) -> DataFrame:
    """Count incident-geocode matches per ZIP code using the given join strategy."""
    data = DataFolder(spark, data_dir)
    geocodes = data.geocodes().drop("zipcode")
    pairs = join_preaggregated(
        data.incidents(*POINT_COLUMNS), geocodes, POINT_COLUMNS, strategy=strategy
    )
    return pairs.groupBy("zip").agg(*to_aliased_columns(matches="sum(copies)"))


def station_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean distance to all firearm incidents in the city."""
    data = DataFolder(spark, data_dir)
    pairs = join_every_station(
        count_by(data.firearm_incidents(), *POINT_COLUMNS), data.located_stations()
    )
    mean_km = "sum(incidents * distance_km) / sum(incidents)"
    return pairs.groupBy("station_id", "division").agg(
        *to_aliased_columns(mean_km=mean_km)
    )


def places_by_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all locations in descending order of incident count."""
    location_counts = count_by(
        DataFolder(spark, data_dir).located_incidents(), *POINT_COLUMNS
    )
    return location_counts.orderBy(desc("incidents"), *POINT_COLUMNS)


def longest_delays(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` reports by reporting delay."""
    incidents = DataFolder(spark, data_dir).incidents("dr_no", "date_rptd", "date_occ")
    delays = incidents.select("dr_no", *to_aliased_columns(delay_days=DELAY_DAYS))
    return top_k(delays, "delay_days", "dr_no", limit)


def top_districts_per_area(
    spark: SparkSession, data_dir: str, districts: int = 3
) -> DataFrame:
    """Return the top reporting districts in each area by incident count."""
    incidents = DataFolder(spark, data_dir).incidents("area", "rpt_dist_no").dropna()
    counts = count_by(incidents, "area", "rpt_dist_no")
    return top_n_per_group(counts, ["area"], "incidents DESC, rpt_dist_no", districts)


def case_status_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by report year and case status, using SQL on the ``incidents`` view."""
    create_incidents_view(DataFolder(spark, data_dir).incidents())
    return spark.sql(STATUS_PER_YEAR_STATEMENT)


def top_offences_per_premises(
    spark: SparkSession, data_dir: str, offences: int = 3
) -> DataFrame:
    """Rank the most frequent offences per premises type, using SQL on the ``incidents`` view."""
    create_incidents_view(DataFolder(spark, data_dir).incidents())
    return spark.sql(TOP_OFFENCES_STATEMENT, args={"offences": offences})
