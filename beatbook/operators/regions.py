"""Partition a small district graph into contiguous, weight-balanced regions around given sites.

Spark aggregates the data to one weight per district, so the graph does not grow with the input.
Each border reassignment depends on the previous one, so this final step runs on the driver.
"""

from collections.abc import Sequence

import numpy as np

# Load imbalance penalty for each phase, as a multiple of the median distance to the nearest site.
LOAD_PENALTIES = np.minimum(0.25 * 1.5 ** np.arange(60), 8)


def partition_districts(
    weights: np.ndarray,
    distances: np.ndarray,
    neighbours: Sequence[set[int]],
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the site assigned to each district of a connected graph, and each site's capacity.

    ``distances`` has a row per district and a column per site. Each region grows from a fixed seed
    district near its site. Border districts are then reassigned, keeping regions contiguous, until
    all loads are within ``tolerance`` of the target load. If no phase achieves that, the best one
    is returned. A district that exceeds the target load by itself sets its region's capacity.
    """
    assignments = np.full(len(weights), -1)
    for site in range(min(distances.shape)):
        assignments[np.where(assignments < 0, distances[:, site], np.inf).argmin()] = (
            site
        )
    seeds = {
        int(assignments[idx]): int(idx) for idx in np.flatnonzero(assignments >= 0)
    }
    queue = list(seeds.values())
    for district in queue:
        unassigned = sorted(
            neighbour
            for neighbour in neighbours[district]
            if assignments[neighbour] < 0
        )
        assignments[unassigned] = assignments[district]
        queue += unassigned

    target_load = _compute_target_load(weights, len(seeds))
    num_sites = distances.shape[1]
    penalty_scale = max(np.median(distances.min(axis=1)), 1e-6) / target_load
    # Add a small weight so that empty districts move with the borders instead of blocking them.
    smoothed_weights = weights + weights.mean() / 50
    # A region that stays overloaded accumulates a load offset until it sheds districts.
    load_offsets, results = np.zeros(num_sites), []
    for penalty in LOAD_PENALTIES * penalty_scale:
        while _reassign_border_districts(
            assignments,
            seeds,
            smoothed_weights,
            distances,
            neighbours,
            penalty,
            load_offsets,
        ):
            pass
        loads = np.bincount(assignments, weights, num_sites)
        site_targets = np.full(num_sites, target_load)
        np.maximum.at(site_targets, assignments, weights)
        capacities = np.floor((1 + tolerance) * site_targets)
        violations = max((loads - capacities).max(), 0), max(
            (1 - tolerance) * target_load - loads.min(), 0
        )
        results.append((violations, assignments.copy(), capacities))
        if not any(violations):
            break
        load_offsets += (loads - site_targets) / 2
    _, assignments, capacities = min(results, key=lambda result: result[0])
    return assignments, capacities


def find_reachable_districts(
    start: int, neighbours: Sequence[set[int]], is_traversable: np.ndarray
) -> set[int]:
    """Return the districts reachable from ``start`` through traversable districts."""
    visited = frontier = {start}
    while frontier:
        frontier = {
            idx
            for district in frontier
            for idx in neighbours[district]
            if is_traversable[idx]
        } - visited
        visited = visited | frontier
    return visited


def _compute_target_load(weights: np.ndarray, num_sites: int) -> float:
    """Return the mean load per region, excluding regions that a single district fills."""
    top_weights = np.sort(weights)[::-1][:num_sites]
    remaining_weights = weights.sum() - np.cumsum(top_weights) + top_weights
    return max(float((remaining_weights / np.arange(num_sites, 0, -1)).min()), 1.0)


def _reassign_border_districts(
    assignments: np.ndarray,
    seeds: dict[int, int],
    weights: np.ndarray,
    costs: np.ndarray,
    neighbours: Sequence[set[int]],
    penalty: float,
    load_offsets: np.ndarray,
) -> bool:
    """Greedily reassign districts to adjacent regions in one pass, and return whether any moved.

    Each move lowers the weighted costs plus ``penalty / 2`` times the squared loads, so repeated
    passes converge. Districts that a move would disconnect from their seed are moved as well.
    """
    loads = np.bincount(assignments, weights, len(load_offsets)) + load_offsets
    moved = False

    def compute_move_delta(
        weight: float, cost_delta: float, source: int, target: int
    ) -> float:
        return cost_delta + penalty * (loads[target] - loads[source] + weight)

    for district, (weight, cost) in enumerate(zip(weights, costs)):
        source = assignments[district]
        targets = {assignments[neighbour] for neighbour in neighbours[district]} - {
            source
        }
        candidates = (
            (
                compute_move_delta(weight, cost[target] - cost[source], source, target),
                target,
            )
            for target in targets
        )
        best_delta, target = min(candidates, default=(0, source))
        if best_delta >= 0 or district == seeds[source]:
            continue
        is_disconnected = assignments == source
        is_disconnected[district] = False
        is_disconnected[
            list(find_reachable_districts(seeds[source], neighbours, is_disconnected))
        ] = False
        to_move = [district, *np.flatnonzero(is_disconnected)]
        cost_delta = np.average(
            costs[to_move, target] - costs[to_move, source], weights=weights[to_move]
        )
        if (
            compute_move_delta(weights[to_move].sum(), cost_delta, source, target)
            < -1e-9
        ):
            assignments[to_move], moved = target, True
            loads[:] = np.bincount(assignments, weights, len(loads)) + load_offsets
    return moved
