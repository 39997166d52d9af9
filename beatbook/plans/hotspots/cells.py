"""Hotspot analysis on a grid of 0.005-degree cells."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import double, to_aliased_columns
from beatbook.functions.grid import NEIGHBOUR_OFFSETS, grid_cell_columns
from beatbook.operators.components import connected_components, relabel
from beatbook.operators.frames import count_by
from beatbook.operators.joins import join_lookup
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import checkpoint, materialize

CELL_KEY = ("cell_y", "cell_x")


def explode_to_neighbours(cells: DataFrame) -> DataFrame:
    """Replicate each row to its own cell, flagged by ``is_own``, and its eight neighbours."""
    return cells.selectExpr("*", f"inline({NEIGHBOUR_OFFSETS})").selectExpr(
        "* EXCEPT (cell_y, cell_x, dy, dx)",
        "cell_y + dy AS cell_y",
        "cell_x + dx AS cell_x",
        "dy = 0 AND dx = 0 AS is_own",
    )


def score_cells(incidents: DataFrame) -> DataFrame:
    """Compute Getis-Ord Gi* for each non-empty cell, over itself and its non-empty neighbours."""
    cells = checkpoint(count_by(incidents, **grid_cell_columns()))
    n, mean, stddev = cells.selectExpr(
        "count(*)", "coalesce(avg(incidents), 0)", "coalesce(stddev_pop(incidents), 0)"
    ).first()
    numerator = f"near_incidents - {double(mean)} * near_cells"
    denominator = (
        f"{double(stddev)} * sqrt(near_cells * ({n}L - near_cells) / {max(n - 1, 1)}L)"
    )
    return (
        explode_to_neighbours(cells)
        .groupBy(*CELL_KEY)
        .agg(
            *to_aliased_columns(
                incidents="max(IF(is_own, incidents, NULL))",
                near_cells="int(count(*))",
                near_incidents="sum(incidents)",
            )
        )
        .filter("incidents IS NOT NULL")
        .select(
            "*", *to_aliased_columns(z_score=f"try_divide({numerator}, {denominator})")
        )
    )


def score_trends(incidents: DataFrame) -> DataFrame:
    """Compute the Mann-Kendall statistic and trend direction of each cell's yearly counts."""
    dated_incidents = incidents.filter("date_occ IS NOT NULL")
    yearly_counts = checkpoint(
        count_by(dated_incidents, **grid_cell_columns(), year="year(date_occ)")
    )
    years = yearly_counts.selectExpr("sort_array(collect_set(year))").scalar()
    mann_kendall_expr = """aggregate(
        transform(series, (later, at) -> aggregate(
            slice(series, 1, at), 0, (score, earlier) -> score + int(sign(later - earlier)))),
        0, (score, part) -> score + part)"""
    direction_expr = """CASE WHEN 4 * abs(trend_score) <= size(series) * (size(series) - 1) THEN 'steady'
                        WHEN trend_score > 0 THEN 'rising' ELSE 'falling' END"""
    return (
        yearly_counts.groupBy(*CELL_KEY)
        .agg(
            *to_aliased_columns(
                incidents="sum(incidents)",
                by_year="map_from_entries(collect_list(struct(year, incidents)))",
            )
        )
        .withColumn("years", years)
        .selectExpr(
            "*",
            "transform(years, y -> coalesce(try_element_at(by_year, y), 0)) AS series",
        )
        .selectExpr("*", f"{mann_kendall_expr} AS trend_score")
        .selectExpr(
            *CELL_KEY,
            "incidents",
            "element_at(series, -1) AS latest_incidents",
            "trend_score",
            f"{direction_expr} AS direction",
        )
    )


def cluster_hot_cells(incidents: DataFrame) -> DataFrame:
    """Return the cells with at least the mean count, each labelled with its connected region."""
    cells = materialize(count_by(incidents, **grid_cell_columns()))
    cell_count, total_incidents = cells.selectExpr(
        "count(*)", "coalesce(sum(incidents), 0)"
    ).first()
    hot_cells = cells.filter(
        f"incidents >= {-(-total_incidents // max(cell_count, 1))}L"
    ).selectExpr("*", "concat(cell_y, ' ', cell_x) AS region")
    edges = explode_to_neighbours(hot_cells.selectExpr(*CELL_KEY, "region AS a")).join(
        hot_cells.selectExpr(*CELL_KEY, "region AS b"), list(CELL_KEY)
    )
    labelled_cells = materialize(
        relabel(hot_cells, "region", connected_components(edges))
    )
    regions = labelled_cells.groupBy("region").agg(
        *to_aliased_columns(
            region_y="min(struct(cell_y, cell_x)).cell_y",
            region_x="min(struct(cell_y, cell_x)).cell_x",
            region_cells="count(*)",
            region_incidents="sum(incidents)",
        )
    )
    return join_lookup(labelled_cells, regions, ["region"]).drop("region")


def hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map incidents onto a grid and score each cell's neighbourhood as a hot or cold spot."""
    return score_cells(DataFolder(spark, data_dir).located_incidents())


def emerging_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each grid cell's yearly incident trend as rising, falling or steady."""
    return score_trends(DataFolder(spark, data_dir).located_incidents("date_occ"))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-count grid cells into contiguous hotspot regions."""
    return cluster_hot_cells(DataFolder(spark, data_dir).located_incidents())
