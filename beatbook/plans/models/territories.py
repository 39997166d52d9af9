"""Infer each area's territory from report coordinates using a multi-resolution grid."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import double, to_aliased_columns
from beatbook.functions.codes import has_valid_coordinates
from beatbook.operators.frames import count_by
from beatbook.operators.joins import join_lookup
from beatbook.operators.lookups import POINT_COLUMNS
from beatbook.plans.models.holdout import split_train_test
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import (
    checkpoint,
    materialize,
    overwrite_table,
    create_scratch_dir,
)

# Grid cell side lengths in degrees. The largest cell covers every valid coordinate.
GRID_CELL_SIZES = (0.0025, 0.005, 0.01, 0.02, 0.04, 0.08, 0.32, 360.0)
# Minimum reports that must agree on a cell's area, so one mislabelled report cannot determine it.
MIN_VOTES = 2

_CELL_KEY = ("side", "square_y", "square_x")


def fit_territories(incidents: DataFrame) -> DataFrame:
    """Return the most frequent area in each non-empty grid cell at each resolution."""
    location_counts = count_by(
        incidents.filter("area IS NOT NULL"), *POINT_COLUMNS, "area"
    )
    votes = (
        _explode_to_grid_cells(location_counts)
        .groupBy(*_CELL_KEY, "area")
        .agg(*to_aliased_columns(votes="sum(incidents)"))
    )
    candidates = votes.filter(
        f"votes >= {MIN_VOTES} OR side = {double(GRID_CELL_SIZES[-1])}"
    )
    return candidates.groupBy(*_CELL_KEY).agg(
        *to_aliased_columns(inferred_area="min(struct(-votes, area)).area")
    )


def infer_areas(territories: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``inferred_area`` from the smallest matching cell, and the mismatch flag ``disagrees``.

    Cells are looked up once per distinct location rather than once per row.
    """
    matched_cells = join_lookup(
        _explode_to_grid_cells(incidents.select(*POINT_COLUMNS).distinct()),
        territories,
        _CELL_KEY,
    )
    predictions = matched_cells.groupBy(*POINT_COLUMNS).agg(
        *to_aliased_columns(inferred_area="min_by(inferred_area, side)")
    )
    return join_lookup(
        incidents, materialize(predictions), POINT_COLUMNS, "left"
    ).select(
        *incidents.columns,
        "inferred_area",
        *to_aliased_columns(disagrees="(area = inferred_area) IS NOT TRUE"),
    )


def _explode_to_grid_cells(locations: DataFrame) -> DataFrame:
    cell_sizes = ", ".join(map(double, GRID_CELL_SIZES))
    return locations.selectExpr(
        "*", f"explode(array({cell_sizes})) AS side"
    ).selectExpr("*", "floor(lat / side) AS square_y", "floor(lon / side) AS square_x")


def infer_area_from_point(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and save the territory model, then infer areas for new reports and flag mismatches."""
    train_df, test_df = split_train_test(
        DataFolder(spark, data_dir), *POINT_COLUMNS, "area"
    )
    model_dir = model_dir or create_scratch_dir(spark, "territories")
    territories = overwrite_table(
        fit_territories(train_df.filter(has_valid_coordinates())), model_dir
    )
    return infer_areas(territories, checkpoint(test_df.filter(has_valid_coordinates())))
