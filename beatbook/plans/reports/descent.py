"""Victims and incidents in the ZIP codes with the lowest and the highest median income."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from beatbook.functions import to_aliased_columns
from beatbook.functions.codes import descent_label, has_descent
from beatbook.operators.joins import join_lookup, join_preaggregated
from beatbook.operators.lookups import (
    INCOME_EXTREMES,
    POINT_COLUMNS,
    get_geocodes_at_income_extremes,
    rank_income_extremes,
)
from beatbook.sources.folder import DataFolder


def count_descents(
    victims: DataFrame,
    end_points: DataFrame,
    by: Sequence[str] = (),
    strategy: str | None = None,
) -> DataFrame:
    """Count victims by ``income_end`` and descent label.

    Victims are counted once per matching ``end_points`` row, including duplicates.
    """
    facts = victims.select(*POINT_COLUMNS, "vict_descent", *by)
    return (
        join_preaggregated(facts, end_points, POINT_COLUMNS, strategy=strategy)
        .groupBy(*by, "income_end", *to_aliased_columns(victim_descent=descent_label()))
        .agg(*to_aliased_columns(crime_total="sum(copies)"))
    )


def _build_descent_report(
    data: DataFolder,
    extremes: Sequence[str],
    year: int,
    zips: int,
    strategy: str | None = None,
) -> DataFrame:
    victims = data.incidents(
        "date_rptd", *POINT_COLUMNS, "vict_descent", where=has_descent(), year=year
    )
    extreme_geocodes = get_geocodes_at_income_extremes(
        data.geocodes(), data.incomes(), zips, extremes
    )
    counts = count_descents(victims, extreme_geocodes, strategy=strategy)
    return counts.orderBy(desc("income_end"), desc("crime_total"), "victim_descent")


def descent_lowest_income(
    spark: SparkSession,
    data_dir: str,
    year: int = 2015,
    zips: int = 3,
    missing_is_lowest: bool = False,
    curated_dir: str | None = None,
) -> DataFrame:
    """Count a year's victims by descent in the ZIP codes with the lowest median income.

    ZIP codes with a missing or unparseable income are excluded, unless ``missing_is_lowest`` is
    set, in which case they rank lowest.
    """
    data = DataFolder(spark, data_dir, curated_dir)
    extreme = "lowest_with_missing" if missing_is_lowest else "lowest"
    return _build_descent_report(data, [extreme], year, zips).drop("income_end")


def descent_highest_income(
    spark: SparkSession,
    data_dir: str,
    year: int = 2015,
    zips: int = 3,
    curated_dir: str | None = None,
) -> DataFrame:
    """Count a year's victims by descent in the ZIP codes with the highest median income."""
    data = DataFolder(spark, data_dir, curated_dir)
    return _build_descent_report(data, ["highest"], year, zips).drop("income_end")


def descent_by_income_hinted(
    spark: SparkSession,
    data_dir: str,
    strategy: str = "shuffle_hash",
    year: int = 2015,
    zips: int = 3,
    curated_dir: str | None = None,
) -> DataFrame:
    """Count victims by descent at both income extremes, using the given geocode join strategy."""
    data = DataFolder(spark, data_dir, curated_dir)
    return _build_descent_report(data, INCOME_EXTREMES, year, zips, strategy)


def income_extreme_zips(spark: SparkSession, data_dir: str, zips: int = 3) -> DataFrame:
    """List the lowest- and highest-income ZIP codes, plus the lowest with nulls ranked first."""
    incomes = DataFolder(spark, data_dir).incomes()
    return rank_income_extremes(
        incomes, zips, [*INCOME_EXTREMES, "lowest_with_missing"]
    )


def geocode_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to every geocode row with identical coordinates."""
    data = DataFolder(spark, data_dir)
    joined = join_lookup(
        data.incidents("dr_no", *POINT_COLUMNS), data.geocodes(), POINT_COLUMNS
    )
    return joined.select("dr_no", *POINT_COLUMNS, "zipcode", "zip")


def incidents_in_extreme_zips(
    spark: SparkSession, data_dir: str, zips: int = 3
) -> DataFrame:
    """List incidents from all years in the lowest- and highest-income ZIPs, once per extreme."""
    data = DataFolder(spark, data_dir)
    extreme_geocodes = get_geocodes_at_income_extremes(
        data.geocodes(), data.incomes(), zips
    ).distinct()
    incidents = data.incidents("dr_no", "date_rptd", "vict_descent", *POINT_COLUMNS)
    return join_lookup(incidents, extreme_geocodes, POINT_COLUMNS).selectExpr(
        "income_end",
        "dr_no",
        "date_rptd AS report_date",
        "vict_descent",
        *POINT_COLUMNS
    )
