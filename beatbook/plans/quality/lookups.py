"""Detect lookup joins that drop or duplicate incidents, and impute ZIPs for unmatched points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.functions.codes import is_firearm, has_valid_coordinates
from beatbook.operators.frames import count_by, union_by_name
from beatbook.operators.joins import join_lookup, join_preaggregated
from beatbook.operators.lookups import POINT_COLUMNS, deduplicate_geocodes
from beatbook.operators.proximity import join_nearest_within_radius, with_position
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import checkpoint

# Geocoded points within this tolerance of the minimum distance are treated as ties.
TIE_TOLERANCE_KM = 0.00001


def audit_keys(
    lookup: DataFrame,
    lookup_name: str,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return a one-row summary of a lookup table's null, duplicate and conflicting keys."""
    value_struct = f"struct({', '.join(value_columns)})"
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    key_stats = lookup.groupBy(*key_columns).agg(
        *to_aliased_columns(
            copies="count(*)", conflicting=f"min({value_struct}) != max({value_struct})"
        )
    )
    return key_stats.agg(
        *to_aliased_columns(
            lookup_name=f"'{lookup_name}'",
            row_count="coalesce(sum(copies), 0)",
            keyless_rows=f"coalesce(sum(IF({has_key}, 0, copies)), 0)",
            distinct_keys=f"count_if({has_key})",
            repeated_keys=f"count_if({has_key} AND copies > 1)",
            conflicting_keys=f"count_if({has_key} AND conflicting)",
            max_rows_per_key=f"coalesce(max(IF({has_key}, copies, 0)), 0)",
        )
    )


def trace_attrition(
    incidents: DataFrame, geocodes: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count rows per report year after each step of the descent and distance reports."""
    flags = incidents.select(
        *POINT_COLUMNS,
        *to_aliased_columns(
            year="year(date_rptd)",
            has_descent="vict_descent IS NOT NULL",
            is_firearm=is_firearm(),
            area=f"IF({is_firearm()} AND {has_valid_coordinates()}, area, NULL)",
        ),
    )
    station_counts = stations.groupBy("area").agg(
        *to_aliased_columns(stations="count(*)")
    )
    geocode_counts = geocodes.groupBy(*POINT_COLUMNS).agg(
        *to_aliased_columns(geocodes="count(*)")
    )
    flags = join_lookup(flags, station_counts, ["area"], "left").drop("area")

    weights = {
        "incidents": "1",
        "with_descent": "has_descent",
        "geocoded": "has_descent AND geocodes > 0",
        "geocode_pairs": "IF(has_descent, geocodes, 0)",
        "firearm": "is_firearm",
        "firearm_located": f"is_firearm AND {has_valid_coordinates()}",
        "assigned": "stations > 0",
        "station_pairs": "stations",
    }
    totals = {
        name: f"sum(copies * coalesce(bigint({sql}), 0))"
        for name, sql in weights.items()
    }
    return (
        join_preaggregated(flags, geocode_counts, POINT_COLUMNS, "left")
        .groupBy("year")
        .agg(*to_aliased_columns(**totals))
    )


def snap_to_nearest_geocode(
    points: DataFrame, geocodes: DataFrame, radius_km: float = 0.25
) -> DataFrame:
    """Return unmatched points with the ZIP of the nearest geocode within ``radius_km``, if any."""
    valid_geocodes = checkpoint(
        deduplicate_geocodes(geocodes.filter(has_valid_coordinates()))
    )
    unmatched = checkpoint(
        points.join(valid_geocodes, list(POINT_COLUMNS), "left_anti")
    )
    candidates = with_position(valid_geocodes).selectExpr(
        "zip", "position AS other_position"
    )
    nearest_matches = (
        join_nearest_within_radius(
            with_position(unmatched.select(*POINT_COLUMNS)),
            candidates,
            radius_km,
            TIE_TOLERANCE_KM,
        )
        .groupBy(*POINT_COLUMNS)
        .agg(*to_aliased_columns(zip="min(zip)", distance_km="min(distance_km)"))
    )
    return unmatched.join(nearest_matches, list(POINT_COLUMNS), "left")


def audit_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the three lookup tables for null, duplicate and conflicting keys."""
    data = DataFolder(spark, data_dir)
    return union_by_name(
        [
            audit_keys(data.geocodes(), "geocodes", POINT_COLUMNS, ["zip"]),
            audit_keys(data.incomes(), "zip_income", ["zip_code"], ["income"]),
            audit_keys(
                data.stations(), "stations", ["area"], ["station_lat", "station_lon"]
            ),
        ]
    )


def report_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly row counts after each filter and lookup join to show row loss and fan-out."""
    data = DataFolder(spark, data_dir)
    incidents = data.incidents(
        "date_rptd", "area", "vict_descent", "weapon_used_cd", *POINT_COLUMNS
    )
    return trace_attrition(incidents, data.geocodes(), data.located_stations())


def snap_missing_geocodes(
    spark: SparkSession, data_dir: str, radius_km: float = 0.25
) -> DataFrame:
    """Impute ZIP codes from the nearest geocode for points that have no exact match."""
    data = DataFolder(spark, data_dir)
    return snap_to_nearest_geocode(
        count_by(data.located_incidents(), *POINT_COLUMNS), data.geocodes(), radius_km
    )
