"""Incident counts by day part: morning, afternoon, evening and night."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from beatbook.functions import to_aliased_columns
from beatbook.functions.codes import DAY_PARTS, STREET, day_part
from beatbook.operators.frames import select_by_position
from beatbook.sources.folder import DataFolder


def count_day_parts(incidents: DataFrame) -> DataFrame:
    """Count incidents by day part, sorted by descending count."""
    counts = incidents.groupBy(*to_aliased_columns(day_split=day_part())).agg(
        *to_aliased_columns(crime_total="count(*)")
    )
    return counts.orderBy(desc("crime_total"), "day_split")


def count_day_parts_by_position(
    df: DataFrame,
    time_position: int = 3,
    premises_position: int = 15,
    premises: str = STREET,
) -> DataFrame:
    """Count incidents by day part for one premises type, selecting columns by position."""
    incidents = select_by_position(
        df, time_occ=time_position, premis_desc=premises_position
    )
    return count_day_parts(incidents.filter(col("premis_desc") == premises))


def pivot_premises_by_day_part(incidents: DataFrame) -> DataFrame:
    """Pivot incident counts by day part for each premises type and label the busiest day part."""
    count_exprs = {part: f"count_if(day_split = '{part}')" for part in DAY_PARTS}
    when_clauses = " ".join(f"WHEN {part} THEN '{part}'" for part in DAY_PARTS)
    return (
        incidents.select("premis_desc", *to_aliased_columns(day_split=day_part()))
        .groupBy("premis_desc")
        .agg(*to_aliased_columns(**count_exprs, crime_total="count(*)"))
        .select(
            "*",
            *to_aliased_columns(
                busiest=f"CASE greatest({', '.join(DAY_PARTS)}) {when_clauses} END"
            ),
        )
    )


def street_dayparts(
    spark: SparkSession,
    data_dir: str,
    premises: str = STREET,
    curated_dir: str | None = None,
) -> DataFrame:
    """Count incidents by day part for one premises type (street by default)."""
    data = DataFolder(spark, data_dir, curated_dir)
    return count_day_parts(
        data.incidents("time_occ", where=col("premis_desc") == premises)
    )


def street_dayparts_positional(
    spark: SparkSession,
    data_dir: str,
    time_position: int = 3,
    premises_position: int = 15,
    curated_dir: str | None = None,
) -> DataFrame:
    """Count street incidents by day part, selecting both columns by zero-based position."""
    incidents = DataFolder(spark, data_dir, curated_dir).incidents()
    return count_day_parts_by_position(incidents, time_position, premises_position)


def premise_daypart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate incidents by premises type and day part."""
    return pivot_premises_by_day_part(
        DataFolder(spark, data_dir).incidents("premis_desc", "time_occ")
    )
