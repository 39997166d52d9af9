"""Top months per year by incident count, implemented with the DataFrame API and Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns, quoted
from beatbook.operators.ranking import top_n_per_group
from beatbook.sources.folder import DataFolder
from beatbook.sources.schemas import (
    CURATED_TYPES,
    standardize_column_name,
    cast_columns,
)

TOP_MONTHS_STATEMENT = """
WITH dated AS (
    SELECT year(IDENTIFIER(:report_date)) AS year, month(IDENTIFIER(:report_date)) AS month
    FROM IDENTIFIER(:view)
),
ranked AS (
    SELECT year, month, count(*) AS crime_total,
           row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, month DESC) AS rank
    FROM dated
    GROUP BY year, month
    HAVING count(year) > 0
)
SELECT * FROM ranked WHERE rank <= :months ORDER BY year, rank
"""


def count_months(incidents: DataFrame) -> DataFrame:
    """Count incidents by the year and month in which they were reported."""
    return (
        incidents.filter("date_rptd IS NOT NULL")
        .groupBy(*to_aliased_columns(year="year(date_rptd)", month="month(date_rptd)"))
        .agg(*to_aliased_columns(crime_total="count(*)"))
    )


def rank_months(month_counts: DataFrame, months: int = 3) -> DataFrame:
    """Return each year's top months by incident count; on ties, the later month ranks first."""
    return top_n_per_group(
        month_counts, ["year"], "crime_total DESC, month DESC", months
    )


def create_incidents_view(incidents: DataFrame, view_name: str = "incidents") -> None:
    """Register incidents as a temp view with curated types and the original column names."""
    column_types = {
        name: CURATED_TYPES.get(standardize_column_name(name), "string")
        for name in incidents.columns
    }
    cast_columns(incidents, column_types).createOrReplaceTempView(view_name)


def top_months_of_view(
    spark: SparkSession,
    view_name: str = "incidents",
    date_column: str = "date_rptd",
    months: int = 3,
) -> DataFrame:
    """Query a view for each year's top months; ``date_column`` may be a name containing spaces."""
    query_params = {
        "view": view_name,
        "report_date": quoted(date_column),
        "months": months,
    }
    return spark.sql(TOP_MONTHS_STATEMENT, args=query_params)


def top_months_per_year(
    spark: SparkSession, data_dir: str, months: int = 3, curated_dir: str | None = None
) -> DataFrame:
    """Find the months with the most reported incidents in each year."""
    incidents = DataFolder(spark, data_dir, curated_dir).incidents("date_rptd")
    return rank_months(count_months(incidents), months).orderBy("year", "rank")


def top_months_per_year_sql(
    spark: SparkSession, data_dir: str, months: int = 3, curated_dir: str | None = None
) -> DataFrame:
    """Create the ``incidents`` temp view and find each year's top months with one SQL statement."""
    create_incidents_view(DataFolder(spark, data_dir, curated_dir).incidents())
    return top_months_of_view(spark, months=months)
