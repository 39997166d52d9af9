"""Assign weighted places to capacity-constrained stations with near-minimal total distance."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatbook.functions import double, let, to_aliased_columns
from beatbook.operators.frames import repartition_across_cores
from beatbook.operators.joins import join_lookup
from beatbook.operators.nearest import with_all_distances
from beatbook.operators.ordering import with_window_columns
from beatbook.sources.scratch import checkpoint, collect_if_small

INITIAL_GROUPS = 1200
MAX_REFINEMENTS = 30
MAX_SUMMARY_CELLS = 25_000_000

# Rounding error allowed per incident (one micrometre) when summing distances.
_ROUNDING_TOLERANCE_KM = 1e-9

ASSIGNMENT_SCHEMA = (
    "lat double, lon double, station_id bigint, incidents bigint, distance_km double"
)


def assign_with_capacity(
    places: DataFrame,
    stations: DataFrame,
    tolerance: float = 0.01,
    first_groups: int = INITIAL_GROUPS,
    max_refinements: int = MAX_REFINEMENTS,
    max_summary_cells: int = MAX_SUMMARY_CELLS,
) -> DataFrame:
    """Allocate each place's ``incidents`` to stations, up to each one's positive ``capacity``.

    Places are aggregated into a bounded number of groups, and the reduced transportation problem is
    solved exactly. Its quotas are allocated back to the places, and its dual prices give a lower
    bound on the optimal total distance. Until the result is within ``tolerance`` of that bound,
    groups are split by each place's cheapest station at those prices.

    A result is returned only once it meets the tolerance. Raises an error if that takes more than
    ``max_refinements`` refinements, or a table of more than ``max_summary_cells`` on the driver.
    """
    station_columns = _collect_columns(
        stations.select("station_id", "capacity"), math.isqrt(max_summary_cells)
    )
    station_ids = station_columns["station_id"]
    capacity = np.array(station_columns["capacity"])
    places = checkpoint(
        with_all_distances(repartition_across_cores(places, "lat", "lon"), stations)
    )
    if not station_ids or places.isEmpty():
        return places.sparkSession.read.schema(ASSIGNMENT_SCHEMA).parquet()

    group_exprs = [_choose_finest_grid(places, first_groups)]
    for _ in range(max_refinements + 1):
        keyed_places = places.selectExpr(
            "*", f"concat_ws(' ', {', '.join(group_exprs)}) AS pool"
        )
        group_keys, supply, cost = _summarize_groups(
            keyed_places, max_summary_cells // len(station_ids)
        )
        flows, prices = solve_min_cost_flow(cost, supply, capacity)
        assignment = _allocate_incidents(keyed_places, group_keys, flows, station_ids)

        adjusted_costs = f"zip_with(distances, array({', '.join(map(double, prices))}), (d, p) -> d + p)"
        adjusted_total = places.selectExpr(
            f"sum(incidents * array_min({adjusted_costs}))"
        ).first()[0]
        lower_bound = adjusted_total - capacity @ prices
        total_km = assignment.selectExpr("sum(incidents * distance_km)").first()[0]
        if (
            total_km
            <= (1 + tolerance) * lower_bound + _ROUNDING_TOLERANCE_KM * supply.sum()
        ):
            return assignment
        group_exprs.append(
            let("offers", adjusted_costs, "array_position(offers, array_min(offers))")
        )
    raise RuntimeError(
        f"After {max_refinements} refinements, {total_km:.1f} km is not proven to be within "
        f"{tolerance:.1%} of the least total distance, which is at least {lower_bound:.1f} km."
    )


def solve_min_cost_flow(
    cost: np.ndarray, supply: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return optimal integer flows from groups (rows) to stations (columns), and the dual prices.

    Uses successive shortest paths: all supply starts at its cheapest station, then excess load is
    pushed along the cheapest path to a station with spare capacity.
    """
    num_groups, num_stations = cost.shape
    if supply.sum() > capacity.sum():
        raise ValueError("The stations cannot take all incidents.")
    flows = np.zeros(cost.shape, dtype=np.int64, order="F")
    flows[np.arange(num_groups), cost.argmin(axis=1)] = supply
    load = flows.sum(axis=0)
    prices = np.zeros(num_stations)
    move_cost = np.full((num_stations, num_stations), np.inf)
    cheapest_group = np.zeros((num_stations, num_stations), dtype=int)

    changed_stations = np.flatnonzero(load)
    while (load > capacity).any():
        for station in changed_stations:
            assigned = np.flatnonzero(flows[:, station])
            cost_delta = cost[assigned] - cost[assigned, station, None]
            move_cost[station], cheapest_group[station] = (
                cost_delta.min(axis=0),
                assigned[cost_delta.argmin(axis=0)],
            )
        path_cost, next_hop = _find_shortest_paths(
            load < capacity, move_cost + prices - prices[:, None]
        )
        prices += path_cost

        start = end = (load - capacity).argmax()
        changed_stations = [start]
        while load[end] >= capacity[end]:
            end = next_hop[end]
            changed_stations.append(end)
        sources = changed_stations[:-1]
        targets = changed_stations[1:]
        moved_groups = cheapest_group[sources, targets]
        excess = load[start] - capacity[start]
        spare_capacity = capacity[end] - load[end]
        amount = min(excess, spare_capacity, flows[moved_groups, sources].min())
        flows[moved_groups, sources] -= amount
        flows[moved_groups, targets] += amount
        load[start] -= amount
        load[end] += amount
    return flows, prices


def _find_shortest_paths(
    is_target: np.ndarray, edge_cost: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost and next hop of each station's shortest path to any target."""
    edge_cost = np.maximum(edge_cost, 0)
    path_cost = np.where(is_target, 0.0, np.inf)
    next_hop = np.arange(len(is_target))
    while True:
        candidate_cost = edge_cost + path_cost
        improved = candidate_cost.min(axis=1) < path_cost
        if not improved.any():
            return path_cost, next_hop
        path_cost[improved] = candidate_cost[improved].min(axis=1)
        next_hop[improved] = candidate_cost[improved].argmin(axis=1)


def _choose_finest_grid(places: DataFrame, max_cells: int) -> str:
    """Return the cell key SQL for the finest grid with up to about ``max_cells`` occupied cells."""
    cell_sizes = [double(360 / 2**level) for level in range(26)]
    cell_exprs = [f"floor(lat / {size}), floor(lon / {size})" for size in cell_sizes]
    cell_counts = (
        places.selectExpr(
            f"posexplode(array({', '.join(f'xxhash64({c})' for c in cell_exprs)}))"
        )
        .groupBy("pos")
        .agg(*to_aliased_columns(cells="hll_sketch_estimate(hll_sketch_agg(col))"))
        .collect()
    )
    level = max(
        (level for level, count in cell_counts if count <= max_cells), default=0
    )
    return f"concat_ws(' ', {cell_exprs[level]})"


def _summarize_groups(
    places: DataFrame, max_groups: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return each group's key, incident count and weighted mean distance to every station."""
    mean_distances = (
        places.selectExpr("pool", "incidents", "posexplode(distances) AS (station, km)")
        .groupBy("pool", "station")
        .agg(
            *to_aliased_columns(
                supply="sum(incidents)", km="sum(incidents * km) / sum(incidents)"
            )
        )
        .groupBy("pool", "supply")
        .agg(*to_aliased_columns(km="sort_array(collect_list(struct(station, km))).km"))
    )
    summary = _collect_columns(mean_distances, max_groups)
    return summary["pool"], np.array(summary["supply"]), np.array(summary["km"])


def _collect_columns(df: DataFrame, max_rows: int) -> dict[str, list]:
    """Collect a small DataFrame as a dict of columns, sorted by the first column."""
    table = collect_if_small(df, max_rows)
    if table is None:
        raise ValueError(
            f"max_summary_cells allows only {max_rows} values of {df.columns[0]}."
        )
    return table.sort_by(df.columns[0]).to_pydict()


def _allocate_incidents(
    places: DataFrame, group_keys: list[str], flows: np.ndarray, station_ids: list[int]
) -> DataFrame:
    """Fill each group's quotas, ordering places by distance to its first minus its last station."""
    cumulative_flows = flows.cumsum(axis=1)
    quotas = [
        [
            {
                "at": idx,
                "station_id": station_ids[idx],
                "start": end[idx] - flow[idx],
                "end": end[idx],
            }
            for idx in np.flatnonzero(flow)
        ]
        for flow, end in zip(flows, cumulative_flows, strict=True)
    ]
    quotas = places.sparkSession.createDataFrame(
        pa.table({"pool": group_keys, "quotas": quotas})
    )
    quotas_with_km = "transform(quotas, q -> struct(q.station_id, q.start, q.end, distances[q.at] AS km))"
    candidates = (
        join_lookup(places, quotas, ["pool"])
        .selectExpr("pool", "lat", "lon", "incidents", f"{quotas_with_km} AS quotas")
        .selectExpr("*", "quotas[0].km - element_at(quotas, -1).km AS reluctance")
    )
    running_totals = with_window_columns(
        candidates,
        ["pool"],
        ["reluctance", "lat", "lon"],
        {"through": ("sum", "incidents")},
    )
    overlap = "least(through, end) - greatest(through - incidents, start)"
    return (
        running_totals.selectExpr(
            "lat", "lon", "incidents", "through", "inline(quotas)"
        )
        .selectExpr(
            "lat", "lon", "station_id", f"{overlap} AS incidents", "km AS distance_km"
        )
        .filter("incidents > 0")
    )
