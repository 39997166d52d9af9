"""Distance joins implemented as equi-joins on a 3D grid in Earth-centred coordinates.

Grid cells are equal-sized cubes, so the joins work at the poles and across the date line. One side
has a ``position`` column and the other ``other_position``. Spatiotemporal joins also need ``day``
and ``other_day``, with ``days`` giving the minimum and maximum days from the first to the second.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from beatbook.functions import double, to_aliased_columns
from beatbook.functions.geodesy import (
    SHORT_GEODESIC_KM,
    chord_km,
    geodesic_km,
    position,
    short_geodesic_km,
)
from beatbook.operators.components import connected_components, relabel
from beatbook.operators.frames import (
    with_columns_evaluated_once,
    repartition_across_cores,
    union_by_name,
)
from beatbook.operators.joins import join_lookup
from beatbook.operators.ranking import top_n_per_group
from beatbook.sources.scratch import materialize, truncate_lineage

# A small grid cell with more distinct points than this is dense and skips the full pairwise join.
CROWD_SIZE = 24

DayRange = tuple[int, int]

_AXES = ("x", "y", "z")


def with_position(points: DataFrame) -> DataFrame:
    """Add the Earth-centred ``position`` computed from ``lat`` and ``lon``."""
    return with_columns_evaluated_once(points, position=position())


def join_within_radius(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    days: DayRange | None = None,
    on: Sequence[str] = (),
    bin_scale: int = 1,
) -> DataFrame:
    """Join points to targets within range, adding ``distance_km`` and, with ``days``, ``days_apart``.

    ``on`` lists additional join keys; other column names must differ. Each point probes up to eight
    grid cells and two time bins that overlap its search range, so cost scales with the number of
    nearby pairs. When those are rare, a ``bin_scale`` above 1 enlarges the cells and time bins, so
    fewer copies of each point are shuffled.
    """
    cell_size = double(2 * radius_km * bin_scale)
    radius = double(radius_km)
    bin_specs = {
        f"_{axis}": (
            f"position.{axis}",
            f"other_position.{axis}",
            f"-{radius}",
            radius,
            cell_size,
        )
        for axis in _AXES
    }
    if days:
        period = (days[1] - days[0] + 1) * bin_scale
        bin_specs["_period"] = ("unix_date(day)", "unix_date(other_day)", *days, period)

    probes = points
    binned_targets = with_columns_evaluated_once(
        targets, other_position="other_position"
    )
    for key, (point_expr, target_expr, start, end, bin_size) in bin_specs.items():
        first_bin, last_bin = (
            f"floor(({point_expr} + {offset}) / {bin_size})" for offset in (start, end)
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({first_bin}, {last_bin})) AS {key}"
        )
        binned_targets = binned_targets.selectExpr(
            "*", f"floor({target_expr} / {bin_size}) AS {key}"
        )
    return in_reach(
        join_lookup(probes, binned_targets, [*bin_specs, *on]).drop(*bin_specs),
        radius_km,
        days,
    )


def join_nearest_within_radius(
    points: DataFrame, targets: DataFrame, radius_km: float, tie_tolerance_km: float = 0
) -> DataFrame:
    """Join each distinct point to its nearest targets within ``radius_km``.

    Targets up to ``tie_tolerance_km`` farther than the nearest count as ties. Targets that differ
    only in position are deduplicated. If targets are dense, the search starts with a small radius
    and expands it only for unmatched points.
    """
    label_cols = [name for name in targets.columns if name != "other_position"]
    cell_counts = targets.groupBy(
        *to_aliased_columns(
            cube=f"struct({grid_cube_index('other_position', radius_km)})"
        )
    ).count()
    max_cell_count = cell_counts.selectExpr("coalesce(max(count), 1)").first()[0]
    num_expansions = max(0, math.floor(math.log(max_cell_count / CROWD_SIZE, 16) + 0.5))

    results = []
    for search_radius in (
        radius_km / 4**step for step in range(num_expansions, -1, -1)
    ):
        min_distance = (
            f"min(distance_km) OVER (PARTITION BY {', '.join(points.columns)})"
        )
        nearest = (
            join_within_radius(
                points, targets, min(search_radius + tie_tolerance_km, radius_km)
            )
            .groupBy(*points.columns, *label_cols)
            .agg(*to_aliased_columns(distance_km="min(distance_km)"))
            .selectExpr("*", f"{min_distance} AS _least_km")
            .filter(
                f"_least_km <= {double(search_radius)} AND distance_km <= _least_km + {double(tie_tolerance_km)}"
            )
            .drop("_least_km")
        )
        if search_radius < radius_km:
            nearest = materialize(nearest)
            points = materialize(points.join(nearest, points.columns, "left_anti"))
        results.append(nearest)
    return union_by_name(results)


def cluster_within_radius(
    points: DataFrame, radius_km: float, max_days: int | None = None
) -> DataFrame:
    """Add ``cluster``, labelling connected components of points linked within ``radius_km``.

    With ``max_days``, linked points must also be at most that many days apart. Points in the same
    small grid cell and time bin are all within range of each other, so they form one graph node.
    The first pass uses only a sample of each dense node's points, which finds nearly all links. The
    second compares all of its points only with nearby points that are still in another cluster.
    """
    days = None if max_days is None else (0, max_days)
    time_cols = ["day AS other_day"] if days else []
    node_key = grid_cube_index("position", 0.99 * radius_km / math.sqrt(3))
    if days:
        node_key += f", floor(unix_date(day) / {max_days + 1}) AS period"
    nodes = points.selectExpr("*", f"string(struct({node_key})) AS _node")
    nodes = materialize(repartition_across_cores(nodes, "position", "_node"))

    dense_nodes = find_dense_groups(
        nodes, ["_node"], **({"other_day": "min(day)"} if days else {})
    )
    dense_nodes = dense_nodes.withColumnRenamed("position", "other_position")
    has_dense_nodes = not dense_nodes.isEmpty()
    targets = nodes.selectExpr("_node AS b", "position AS other_position", *time_cols)
    sampled_targets = top_n_per_group(
        targets, ["b"], "hash(other_position)", CROWD_SIZE
    )
    edges = join_within_radius(
        nodes, sampled_targets if has_dense_nodes else targets, radius_km, days
    )
    clusters = connected_components(edges.selectExpr("_node AS a", "b"))
    clustered_points = relabel(
        nodes.withColumnRenamed("_node", "cluster"), "cluster", clusters
    )
    if not has_dense_nodes:
        return clustered_points

    clustered_points = materialize(clustered_points)
    dense_nodes = truncate_lineage(
        relabel(dense_nodes.selectExpr("*", "_node AS _cluster"), "_cluster", clusters)
    )
    merge_candidates = (
        join_within_radius(
            clustered_points,
            dense_nodes,
            1.5 * radius_km,
            days and (-max_days, max_days),
        )
        .filter(
            f"cluster != _cluster AND distance_km <= {double(radius_km)} + spread_km"
        )
        .selectExpr(*clustered_points.columns, "_cluster", "_node AS b")
    )
    edges = in_reach(join_lookup(merge_candidates, targets, ["b"]), radius_km, days)
    merged_clusters = connected_components(
        edges.selectExpr("cluster AS a", "_cluster AS b")
    )
    return relabel(clustered_points, "cluster", merged_clusters)


def grid_cube_index(point: str, cell_size_km: float) -> str:
    """Return SQL for the x, y and z indexes of the grid cell containing a position."""
    return ", ".join(
        f"floor({point}.{axis} / {double(cell_size_km)}) AS {axis}" for axis in _AXES
    )


def find_dense_groups(
    points: DataFrame, key: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return dense groups with their bounding spheres (centre ``position``, radius ``spread_km``)."""
    bounds = {
        axis: (f"min(position.{axis})", f"max(position.{axis})") for axis in _AXES
    }
    centre = ", ".join(
        f"({low} + {high}) / 2 AS {axis}" for axis, (low, high) in bounds.items()
    )
    squared_diagonal = " + ".join(
        f"pow({high} - {low}, 2)" for low, high in bounds.values()
    )
    bounding_sphere = {
        "position": f"struct({centre})",
        "spread_km": f"0.501D * sqrt({squared_diagonal})",
    }
    groups = points.groupBy(*key).agg(
        *to_aliased_columns(**bounding_sphere, **aggregates, _size="count(*)")
    )
    return materialize(groups.filter(f"_size > {CROWD_SIZE}").drop("_size"))


def in_reach(pairs: DataFrame, radius_km: float, days: DayRange | None) -> DataFrame:
    """Filter pairs to those within the radius and day range, applying the cheapest filters first."""
    if days:
        pairs = pairs.selectExpr("*", "datediff(other_day, day) AS days_apart")
        pairs = pairs.filter(f"days_apart BETWEEN {days[0]} AND {days[1]}")
    pairs = pairs.filter(
        f"{chord_km('position', 'other_position')} <= {double(radius_km)}"
    )
    distance_fn = short_geodesic_km if radius_km <= SHORT_GEODESIC_KM else geodesic_km
    pairs_with_distance = with_columns_evaluated_once(
        pairs, distance_km=distance_fn("position", "other_position")
    )
    return pairs_with_distance.filter(f"distance_km <= {double(radius_km)}")
