"""Exact sums over nearby point pairs, computed cell by cell on a multi-level grid.

At each level a *node* is either a dense cell or a single point in a sparse cell. A node pair that
lies entirely on one side of every distance limit is resolved from its total weights. Cells are
subdivided only when a pair straddles a limit, so point-to-point comparisons are confined to pairs
near the limits: their number grows with density to the power 1.5 rather than quadratically.

Points have ``position`` and ``weight`` columns, plus ``day`` when a day range is used.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from beatbook.functions import double, to_aliased_columns
from beatbook.operators.frames import union_by_name
from beatbook.operators.joins import join_lookup
from beatbook.operators.proximity import (
    DayRange,
    find_dense_groups,
    grid_cube_index,
    in_reach,
    join_within_radius,
)
from beatbook.sources.scratch import materialize


class _GridLevel(NamedTuple):
    nodes: DataFrame
    crowded_points: DataFrame | None


def count_weighted_pairs(
    points: DataFrame, limits_km: Sequence[float], days: DayRange | None = None
) -> DataFrame:
    """Return rows whose ``pairs`` column sums the weight products of all ordered pairs in range.

    All pairs aggregated into a row lie on the same side of every limit as its ``distance_km``.
    If ``days`` is given, they also share its ``days_apart`` value.
    """
    radius_km = max(limits_km)
    time_columns = ["day"] if days else []
    levels = _build_grid_levels(points, min(limits_km) / 2, time_columns)
    level = next(levels)
    pairs, resolved_parts = (
        _first_pairs(level, level, radius_km, min(limits_km) / 2, days),
        [],
    )
    while level.crowded_points:
        straddles_any_limit = " OR ".join(map(_straddles_limit, limits_km))
        resolved_parts.append(pairs.filter(f"NOT ({straddles_any_limit})"))
        level = next(levels)
        straddling_pairs = materialize(pairs.filter(straddles_any_limit))
        pairs = _split_pairs(straddling_pairs, level, level, radius_km, days)
    output_exprs = [
        "distance_km",
        "weight * other_weight AS pairs",
        *(["days_apart"] if days else []),
    ]
    pair_counts = union_by_name(
        part.selectExpr(*output_exprs) for part in (*resolved_parts, pairs)
    )
    return pair_counts.filter(f"distance_km <= {double(radius_km)}")


def find_points_with_neighbours(
    points: DataFrame,
    other_points: DataFrame,
    radius_km: float,
    min_weight: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each ``position`` whose neighbours within the radius total at least ``min_weight``.

    With ``by``, ``other_points`` are counted separately per group, and the grouping columns are
    also returned. A node is no longer subdivided once the lower bound on its neighbour weight
    reaches ``min_weight`` or the upper bound falls below it.
    """
    own_levels = _build_grid_levels(points, radius_km / 2)
    other_levels = _build_grid_levels(other_points, radius_km / 2, by)
    own, other = next(own_levels), next(other_levels)
    pairs = _first_pairs(own, other, radius_km, radius_km / 2).selectExpr(
        "*", "0L AS banked"
    )
    label_exprs = [f"other_{name} AS {name}" for name in by]
    group_key_expr = (
        f"struct({', '.join(['cell', 'position', *label_exprs])}) AS question"
    )
    is_within_radius = (
        f"distance_km + spread_km + other_spread_km <= {double(radius_km)}"
    )
    confirmed_weight = f"max(banked) + sum(IF({is_within_radius}, other_weight, 0))"
    uncertain_weight = f"sum(IF({_straddles_limit(radius_km)}, other_weight, 0))"

    matched_parts = []
    while True:
        pairs = pairs.selectExpr("*", group_key_expr)
        totals = materialize(
            pairs.groupBy("question").agg(
                *to_aliased_columns(sure=confirmed_weight, doubtful=uncertain_weight)
            )
        )
        matched_nodes = totals.filter(f"sure >= {min_weight}L").select("question.*")
        matched_parts.append(matched_nodes.filter("cell IS NULL"))
        if own.crowded_points:
            matched_parts.append(
                join_lookup(
                    own.crowded_points, matched_nodes.drop("position"), ["cell"]
                )
            )
        unresolved_nodes = totals.filter(
            f"sure < {min_weight}L AND sure + doubtful >= {min_weight}L"
        )
        if unresolved_nodes.isEmpty():
            return union_by_name(part.select("position", *by) for part in matched_parts)
        straddling_pairs = pairs.filter(_straddles_limit(radius_km)).drop("banked")
        straddling_pairs = straddling_pairs.join(
            unresolved_nodes.selectExpr("question", "sure AS banked"), "question"
        )
        own = next(own_levels, None)
        other = next(other_levels, None)
        pairs = _split_pairs(
            materialize(straddling_pairs.drop("question")), own, other, radius_km
        )


def _build_grid_levels(
    points: DataFrame, cell_size_km: float, labels: Sequence[str] = ()
) -> Iterator[_GridLevel]:
    """Yield progressively finer grid levels, subdividing dense cells until none remain."""

    def build_cell_key(size_km: float) -> str:
        return f"struct({', '.join([grid_cube_index('position', size_km), *labels])})"

    points = points.groupBy("position", *labels).agg(
        *to_aliased_columns(weight="sum(weight)")
    )
    while points:
        points = materialize(points.select("position", "weight", *labels))
        points = points.select(
            "*",
            *to_aliased_columns(
                cell=build_cell_key(cell_size_km),
                parent=build_cell_key(2 * cell_size_km),
            ),
        )
        dense_cells = find_dense_groups(
            points, ["cell", "parent", *labels], weight="sum(weight)"
        )
        sparse_points, dense_points = points, None
        if not dense_cells.isEmpty():
            sparse_points = join_lookup(points, dense_cells, ["cell"], "left_anti")
            dense_points = join_lookup(points, dense_cells, ["cell"], "left_semi")
        sparse_points = sparse_points.selectExpr("* EXCEPT (cell)", "0D AS spread_km")
        yield _GridLevel(
            dense_cells.unionByName(sparse_points, allowMissingColumns=True),
            dense_points,
        )
        points = dense_points
        cell_size_km = cell_size_km / 2


def _first_pairs(
    own: _GridLevel,
    other: _GridLevel,
    radius_km: float,
    cell_size_km: float,
    days: DayRange | None = None,
) -> DataFrame:
    """Return candidate node pairs; a dense cell's points lie within one cell width of its centre."""
    search_radius_km = radius_km + sum(
        cell_size_km for level in (own, other) if level.crowded_points
    )
    own_nodes = own.nodes.drop("parent")
    other_nodes = _prefix_columns(other.nodes.drop("parent"), "other_")
    return join_within_radius(own_nodes, other_nodes, search_radius_km, days)


def _split_pairs(
    straddling_pairs: DataFrame,
    own: _GridLevel | None,
    other: _GridLevel | None,
    radius_km: float,
    days: DayRange | None = None,
) -> DataFrame:
    """Replace the dense cells in each pair with their child nodes from the next level."""
    pairs = straddling_pairs.drop("distance_km", "days_apart")
    for prefix, level in (("", own), ("other_", other)):
        if level:
            cell_column = f"{prefix}cell"
            children = _prefix_columns(level.nodes, prefix).withColumnRenamed(
                f"{prefix}parent", "_key"
            )
            dense_pairs = pairs.filter(f"{cell_column} IS NOT NULL").selectExpr(
                "*", f"{cell_column} AS _key"
            )
            child_pairs = join_lookup(
                dense_pairs.drop(*children.drop("_key").columns), children, ["_key"]
            )
            pairs = pairs.filter(f"{cell_column} IS NULL").unionByName(
                child_pairs.drop("_key")
            )
    return in_reach(pairs, 2 * radius_km, days)


def _prefix_columns(nodes: DataFrame, prefix: str) -> DataFrame:
    return nodes.toDF(*(f"{prefix}{name}" for name in nodes.columns))


def _straddles_limit(limit_km: float) -> str:
    min_distance, max_distance = (
        f"distance_km {sign} spread_km {sign} other_spread_km" for sign in "-+"
    )
    return f"({min_distance} <= {double(limit_km)} AND {max_distance} > {double(limit_km)})"
