"""Join incidents with the lookup tables into one denormalized analysis table."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.functions.codes import day_part, descent_label, has_valid_coordinates
from beatbook.functions.geodesy import geodesic_km, position
from beatbook.operators.joins import KeySample, join_lookup, materialize_if_large
from beatbook.operators.lookups import (
    POINT_COLUMNS,
    deduplicate_incomes,
    deduplicate_geocodes,
)
from beatbook.operators.proximity import with_position
from beatbook.operators.ranking import top_n_per_group
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import overwrite_table, create_scratch_dir


def enrich(
    incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return one row per incident. Lookups are deduplicated by join key; unmatched keys give null."""
    main_stations = top_n_per_group(stations, ["area"], "station_id", 1).select(
        "area",
        "division",
        *to_aliased_columns(
            station_located=has_valid_coordinates("station_lat", "station_lon"),
            station_position=position("station_lat", "station_lon"),
        ),
    )
    zip_lookup = join_lookup(
        deduplicate_geocodes(geocodes), deduplicate_incomes(incomes), ["zip"], "left"
    )
    sample = KeySample(incidents.select(*POINT_COLUMNS, "area"))
    joined = join_lookup(
        incidents,
        materialize_if_large(zip_lookup),
        POINT_COLUMNS,
        "left",
        sample=sample,
    )
    joined = join_lookup(joined, main_stations, ["area"], "left", sample=sample)
    distance_expr = geodesic_km("position", "station_position")
    return with_position(joined).select(
        "dr_no",
        *to_aliased_columns(
            report_date="date_rptd",
            day_split=day_part(),
            victim_descent=descent_label(),
        ),
        "zip",
        "income",
        "division",
        *to_aliased_columns(
            distance_km=f"IF(station_located AND {has_valid_coordinates()}, {distance_expr}, NULL)"
        ),
    )


def enrich_incidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write incidents enriched with part of day, descent label, ZIP, income and area station."""
    data = DataFolder(spark, data_dir)
    incidents = data.incidents(
        "dr_no", "date_rptd", "time_occ", "vict_descent", "area", *POINT_COLUMNS
    )
    enriched = enrich(incidents, data.geocodes(), data.incomes(), data.stations())
    return overwrite_table(enriched, out_dir or create_scratch_dir(spark, "enriched"))
