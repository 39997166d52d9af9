"""Station workload balancing through capacity-constrained assignment of incident locations."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators.assignment import (
    MAX_REFINEMENTS,
    MAX_SUMMARY_CELLS,
    assign_with_capacity,
)
from beatbook.operators.frames import count_by
from beatbook.operators.lookups import POINT_COLUMNS
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import materialize


def balance_workload(
    incidents: DataFrame,
    stations: DataFrame,
    headroom: float = 0.25,
    **solver_options: float,
) -> DataFrame:
    """Allocate each location's incidents to stations, capping load at ``headroom`` above the mean.

    ``solver_options`` are passed to ``assign_with_capacity``.
    """
    location_counts = materialize(count_by(incidents, *POINT_COLUMNS))
    total_incidents = location_counts.selectExpr("coalesce(sum(incidents), 0)").first()[
        0
    ]
    capacity = math.ceil(
        (1 + Fraction(str(headroom))) * total_incidents / max(stations.count(), 1)
    )
    stations_with_capacity = stations.selectExpr("*", f"{capacity}L AS capacity")
    return assign_with_capacity(
        location_counts, stations_with_capacity, **solver_options
    )


def balance_station_workload(
    spark: SparkSession,
    data_dir: str,
    headroom: float = 0.25,
    tolerance: float = 0.01,
    max_refinements: int = MAX_REFINEMENTS,
    max_summary_cells: int = MAX_SUMMARY_CELLS,
) -> DataFrame:
    """Assign firearm incidents to stations within capacity, with near-minimal total distance.

    The job fails unless the total distance is proven to be within ``tolerance`` of the optimum.
    """
    data = DataFolder(spark, data_dir)
    return balance_workload(
        data.firearm_incidents(),
        data.located_stations(),
        headroom,
        tolerance=tolerance,
        max_refinements=max_refinements,
        max_summary_cells=max_summary_cells,
    )
