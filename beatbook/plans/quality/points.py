"""Repair missing or invalid coordinates that exclude incidents from map and distance reports."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.functions.codes import has_valid_coordinates
from beatbook.operators.frames import count_by
from beatbook.operators.joins import join_lookup
from beatbook.operators.lookups import POINT_COLUMNS
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import checkpoint, materialize

# Data entry errors, as (error type, corrected latitude SQL, corrected longitude SQL).
COORDINATE_CORRECTIONS = (
    ("swapped", "lon", "lat"),
    ("lost_sign", "lat", "-lon"),
    *(("lost_decimal_point", f"lat / 1e{digits}", "lon") for digits in range(1, 7)),
    *(("lost_decimal_point", "lat", f"lon / 1e{digits}") for digits in range(1, 7)),
)

_NORMALIZED_ADDRESS_EXPR = "nullif(trim(regexp_replace(location_text, ' +', ' ')), '')"


def correct_coordinate_errors(points: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Return a ``repair`` for each distinct point whose corrected coordinates match a geocode."""
    correction_structs = ", ".join(
        f"struct('{error_type}' AS method, {lat} AS lat, {lon} AS lon)"
        for error_type, lat, lon in COORDINATE_CORRECTIONS
    )
    candidates = points.distinct().selectExpr(
        "struct(lat, lon) AS filed", f"inline(array({correction_structs}))"
    )
    matches = candidates.join(
        geocodes.filter(has_valid_coordinates()).select(*POINT_COLUMNS).distinct(),
        list(POINT_COLUMNS),
    )
    first_match_expr = "min(struct(method, lat, lon))"
    return (
        matches.groupBy("filed")
        .agg(*to_aliased_columns(repair=first_match_expr))
        .select("filed.*", "repair")
    )


def find_majority_points(located_incidents: DataFrame) -> DataFrame:
    """Return, as ``usual``, the point shared by over half the incidents at an ``address``, if any."""
    return (
        count_by(located_incidents, "address", *POINT_COLUMNS)
        .groupBy("address")
        .agg(
            *to_aliased_columns(
                top="max(struct(incidents, lat, lon))", total="sum(incidents)"
            )
        )
        .filter("2 * top.incidents > total")
        .selectExpr(
            "address", "struct('same_address' AS method, top.lat, top.lon) AS usual"
        )
    )


def repair_points(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Return the repaired point and repair ``method`` for each incident without valid coordinates.

    Data entry corrections take precedence over the address's majority point. If neither applies,
    ``method``, ``lat`` and ``lon`` are null.
    """
    normalized = incidents.select(
        "dr_no", *POINT_COLUMNS, *to_aliased_columns(address=_NORMALIZED_ADDRESS_EXPR)
    )
    invalid_rows = checkpoint(
        normalized.filter(f"{has_valid_coordinates()} IS NOT TRUE")
    )
    repairs = materialize(
        correct_coordinate_errors(invalid_rows.select(*POINT_COLUMNS), geocodes)
    )
    majority_points = materialize(
        find_majority_points(normalized.filter(has_valid_coordinates()))
    )
    joined = join_lookup(
        join_lookup(invalid_rows, repairs, POINT_COLUMNS, "left"),
        majority_points,
        ["address"],
        "left",
    )
    return joined.selectExpr(
        "dr_no",
        "lat AS filed_lat",
        "lon AS filed_lon",
        "coalesce(repair, usual) AS found",
    ).selectExpr("* EXCEPT (found)", "found.*")


def repair_missing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair missing or invalid coordinates by correcting typos or imputing from the address."""
    data = DataFolder(spark, data_dir)
    return repair_points(
        data.incidents("dr_no", *POINT_COLUMNS, "location_text"), data.geocodes()
    )
