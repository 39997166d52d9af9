"""Prepare the geocode, income and station lookups for joins by point, ZIP and area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, explode, when

from beatbook.functions import to_aliased_columns
from beatbook.functions.geodesy import geodesic_km, position
from beatbook.operators.frames import union_by_name
from beatbook.operators.joins import join_lookup, materialize_if_large
from beatbook.operators.proximity import with_position
from beatbook.operators.ranking import top_k

POINT_COLUMNS = ("lat", "lon")
INCOME_EXTREMES = ("lowest", "highest")

_INCOME_SORT_ORDERS = {
    "lowest": {"ascending": True},
    "highest": {"ascending": False},
    "lowest_with_missing": {"ascending": True, "keep_nulls": True},
}


def deduplicate_geocodes(geocodes: DataFrame) -> DataFrame:
    """Return one non-null ``zip`` per point, keeping the smallest if rows conflict."""
    return (
        geocodes.filter("zip IS NOT NULL")
        .groupBy(*POINT_COLUMNS)
        .agg(*to_aliased_columns(zip="min(zip)"))
    )


def deduplicate_incomes(incomes: DataFrame) -> DataFrame:
    """Return one non-null ``income`` per ``zip``, keeping the highest if rows conflict."""
    valid_incomes = incomes.filter("zip_code IS NOT NULL AND income IS NOT NULL")
    return valid_incomes.groupBy(*to_aliased_columns(zip="zip_code")).agg(
        *to_aliased_columns(income="max(income)")
    )


def rank_income_extremes(
    incomes: DataFrame, num_zips: int = 3, extremes: Sequence[str] = INCOME_EXTREMES
) -> DataFrame:
    """Return the top ``num_zips`` income rows for each ``income_end``, with their rank.

    Ranking is by row, so duplicate ZIPs and ZIPs without incidents count towards the limit.
    """
    return union_by_name(
        top_k(
            incomes, "income", "zip_code", num_zips, **_INCOME_SORT_ORDERS[extreme]
        ).selectExpr(f"'{extreme}' AS income_end", "rank", "zip_code", "income")
        for extreme in extremes
    )


def get_geocodes_at_income_extremes(
    geocodes: DataFrame,
    incomes: DataFrame,
    num_zips: int = 3,
    extremes: Sequence[str] = INCOME_EXTREMES,
) -> DataFrame:
    """Return the geocode points in ZIPs at the income extremes, once per matching ``income_end``.

    The few ZIPs are applied as a literal filter, so the lookup shrinks before its points are parsed.
    A large lookup is materialized after filtering so its actual size determines the join strategy.
    """
    ranked_incomes = rank_income_extremes(incomes, num_zips, extremes).collect()
    extreme_labels = [
        when(
            col("zip").isin(
                [r.zip_code for r in ranked_incomes if r.income_end == extreme]
            ),
            extreme,
        )
        for extreme in extremes
    ]
    points = geocodes.filter(coalesce(*extreme_labels).isNotNull()).select(
        *POINT_COLUMNS,
        explode(array_compact(array(*extreme_labels))).alias("income_end"),
    )
    return materialize_if_large(points)


def join_assigned_stations(
    incidents: DataFrame, stations: DataFrame, strategy: str | None = None
) -> DataFrame:
    """Join each incident to every station in its area, adding ``distance_km`` as a 32-bit float."""
    stations = stations.select(
        "*", *to_aliased_columns(other_position=position("station_lat", "station_lon"))
    )
    pairs = with_position(join_lookup(incidents, stations, ["area"], strategy=strategy))
    distance = geodesic_km("position", "other_position", "float")
    return pairs.selectExpr(
        "* EXCEPT (position, other_position)", f"{distance} AS distance_km"
    )
