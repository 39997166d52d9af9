"""Incident counts and income by ZIP code.

Lookups are deduplicated to one ZIP per point and one income per ZIP. Window functions run on
ZIP-level aggregates, so their input size does not grow with the number of incidents.
"""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.functions.codes import (
    descent_label,
    has_descent,
    is_firearm,
    is_night_time,
    is_street,
)
from beatbook.operators.frames import fill_missing_counts
from beatbook.operators.joins import join_preaggregated
from beatbook.operators.lookups import (
    POINT_COLUMNS,
    deduplicate_incomes,
    deduplicate_geocodes,
)
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import checkpoint

INCIDENT_KINDS = {
    "street": is_street(),
    "night": is_night_time(),
    "firearm": is_firearm(),
}
KIND_COLUMNS = ("premis_desc", "time_occ", "weapon_used_cd")


def count_by_zip(
    incidents: DataFrame, geocodes: DataFrame, **group_exprs: str
) -> DataFrame:
    """Count geocoded ``incidents``, grouped by ``zip`` and ``group_exprs``."""
    facts = incidents.select(*POINT_COLUMNS, *to_aliased_columns(**group_exprs))
    joined = join_preaggregated(facts, deduplicate_geocodes(geocodes), POINT_COLUMNS)
    return joined.groupBy("zip", *group_exprs).agg(
        *to_aliased_columns(incidents="sum(copies)")
    )


def profile_zip_years(
    incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame
) -> DataFrame:
    """Return total and per-kind incident counts, income and rank for each ZIP and report year."""
    kind_aggs = {
        f"{kind}_incidents": f"sum(IF({kind}, incidents, 0))" for kind in INCIDENT_KINDS
    }
    return (
        _count_by_zip_and_year(incidents, geocodes, **INCIDENT_KINDS)
        .groupBy("zip", "year")
        .agg(*to_aliased_columns(incidents="sum(incidents)", **kind_aggs))
        .join(deduplicate_incomes(incomes), "zip", "left")
        .selectExpr(
            "*", "rank() OVER (PARTITION BY year ORDER BY incidents DESC) AS rank"
        )
    )


def assign_income_quintiles(incomes: DataFrame) -> DataFrame:
    """Assign each ZIP an income quintile from 1 to 5; equal incomes share a quintile."""
    lower_income_count = "(rank() OVER (ORDER BY income) - 1)"
    quintile = f"int(1 + 5 * {lower_income_count} DIV count(*) OVER ())"
    return deduplicate_incomes(incomes).select(
        "zip", *to_aliased_columns(quintile=quintile)
    )


def count_descents_by_quintile(
    victims: DataFrame, geocodes: DataFrame, incomes: DataFrame
) -> DataFrame:
    """Return the victim count and share by descent within each report year and income quintile."""
    share = "crime_total / sum(crime_total) OVER (PARTITION BY year, quintile)"
    return (
        _count_by_zip_and_year(victims, geocodes, vict_descent="vict_descent")
        .join(assign_income_quintiles(incomes), "zip")
        .groupBy(
            "year", "quintile", *to_aliased_columns(victim_descent=descent_label())
        )
        .agg(*to_aliased_columns(crime_total="sum(incidents)"))
        .select("*", *to_aliased_columns(share=share))
    )


def correlate_with_income(
    incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame
) -> DataFrame:
    """Compute the correlation between ZIP income and incident count for each report year.

    Only ZIPs with an income and at least one incident in any year are included.
    """
    counts = checkpoint(
        _count_by_zip_and_year(incidents, geocodes).join(
            deduplicate_incomes(incomes), "zip"
        )
    )
    years = counts.selectExpr("collect_set(year)").scalar()
    return (
        fill_missing_counts(counts, ["zip", "income"], "year", years)
        .select(
            "*",
            *to_aliased_columns(
                income_rank=_mean_rank("income"), count_rank=_mean_rank("incidents")
            ),
        )
        .groupBy("year")
        .agg(
            *to_aliased_columns(
                zips="count(*)",
                incidents="sum(incidents)",
                pearson=_correlation("income", "incidents"),
                spearman=_correlation("income_rank", "count_rank"),
            )
        )
    )


def _count_by_zip_and_year(
    incidents: DataFrame, geocodes: DataFrame, **group_exprs: str
) -> DataFrame:
    dated_incidents = incidents.filter("date_rptd IS NOT NULL")
    return count_by_zip(
        dated_incidents, geocodes, year="year(date_rptd)", **group_exprs
    )


def _mean_rank(column: str) -> str:
    """Return SQL for the rank of ``column`` within each year; ties get their average rank."""
    window = f"(PARTITION BY year ORDER BY {column})"
    return f"(rank() OVER {window} + count(*) OVER {window}) / 2"


def _correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, which is null if either column is constant.

    The built-in ``corr`` fails on constant input in ANSI mode.
    """
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"IF({both_vary}, covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})), NULL)"


def zip_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report income and total, street, night and firearm incident counts by ZIP code and year."""
    data = DataFolder(spark, data_dir)
    incidents = data.incidents("date_rptd", *POINT_COLUMNS, *KIND_COLUMNS)
    return profile_zip_years(incidents, data.geocodes(), data.incomes())


def descent_by_income_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count victims by descent for every income quintile and year."""
    data = DataFolder(spark, data_dir)
    victims = data.incidents(
        "date_rptd", *POINT_COLUMNS, "vict_descent", where=has_descent()
    )
    return count_descents_by_quintile(victims, data.geocodes(), data.incomes())


def income_incident_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly correlation between ZIP code income and incident count."""
    data = DataFolder(spark, data_dir)
    incidents = data.incidents("date_rptd", *POINT_COLUMNS)
    return correlate_with_income(incidents, data.geocodes(), data.incomes())
