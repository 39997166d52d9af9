"""Incident count cube over year, area and day part, including all subtotals."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.functions.codes import day_part, is_firearm
from beatbook.sources.folder import DataFolder

DIMENSIONS = ("year", "area", "day_split")


def build_cube(incidents: DataFrame) -> DataFrame:
    """Build the cube, with ``rolled_up`` as the grouping ID bitmask (year 4, area 2, day part 1).

    A plain distinct count would shuffle every report once per grouping set. Reports whose rows all
    fall in one cell are additive and can be pre-aggregated, so only the few reports that span
    multiple cells keep their ID for the distinct count.
    """
    sum_exprs = {
        "incidents": "sum(incidents)",
        "firearm_incidents": "sum(firearm_incidents)",
    }
    multi_cell_id_expr = "IF(count(*) OVER (PARTITION BY dr_no) > 1, dr_no, NULL)"
    return (
        incidents.groupBy(
            "dr_no",
            "area",
            *to_aliased_columns(year="year(date_rptd)", day_split=day_part()),
        )
        .agg(
            *to_aliased_columns(
                incidents="count(*)", firearm_incidents=f"count_if({is_firearm()})"
            )
        )
        .select("*", *to_aliased_columns(straddler=multi_cell_id_expr))
        .groupBy(*DIMENSIONS, "straddler")
        .agg(
            *to_aliased_columns(
                **sum_exprs,
                contained="count_if(straddler IS NULL AND dr_no IS NOT NULL)",
            )
        )
        .cube(*DIMENSIONS)
        .agg(
            *to_aliased_columns(
                rolled_up="int(grouping_id())",
                **sum_exprs,
                distinct_reports="sum(contained) + count(DISTINCT straddler)",
            )
        )
        .select("rolled_up", *DIMENSIONS, *sum_exprs, "distinct_reports")
    )


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute counts by year, area and day part, with all subtotals, for dashboards."""
    columns = ("dr_no", "date_rptd", "area", "time_occ", "weapon_used_cd")
    return build_cube(DataFolder(spark, data_dir).incidents(*columns))
