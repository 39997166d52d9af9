"""k-means with multiple random starts run in parallel.

A single start often converges to a poor local optimum, and MLlib runs one start per fit. Here each
pass over the data updates every start, so additional starts need no additional passes.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from beatbook.functions import to_aliased_columns
from beatbook.sources.scratch import checkpoint

NUM_STARTS = 64
MAX_ITERATIONS = 300
# Stop when the best start's sum of squared distances improves by less than this fraction.
MIN_IMPROVEMENT = 0.002

Centres = list[list[float]]


def assign_clusters(
    df: DataFrame, features: Sequence[str], k: int, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Add a ``cluster_id`` from 0 to k - 1.

    With fewer than ``k`` distinct points, each gets its own cluster. Raises ``RuntimeError`` if the
    clusters do not converge within ``max_steps``.
    """
    points = checkpoint(
        df.groupBy(*features).agg(*to_aliased_columns(weight="count(*)"))
    )
    best_centres = _refine_centres(
        points, features, _init_centres(points, features, k), max_steps
    )
    return _place(df, features, [best_centres]).select(*df.columns, "cluster_id")


def _init_centres(points: DataFrame, features: Sequence[str], k: int) -> list[Centres]:
    """Seed each start with k-means++, weighting points by squared distance to the nearest centre."""
    feature_list = ", ".join(features)
    starts = [[] for _ in range(NUM_STARTS)]
    for centre_index in range(k):
        uniform = f"(pmod(xxhash64(start, {centre_index}, {feature_list}), 1000000000) + 0.5D) / 1e9"
        sampled_centre = f"min_by(array({feature_list}), -ln({uniform}) / (weight * coalesce(gap, 1)))"
        candidates = _place(points, features, starts).filter("gap IS DISTINCT FROM 0")
        for start, centre in (
            candidates.groupBy("start")
            .agg(*to_aliased_columns(centre=sampled_centre))
            .collect()
        ):
            starts[start].append(centre)
    return starts


def _refine_centres(
    points: DataFrame, features: Sequence[str], starts: list[Centres], max_steps: int
) -> Centres:
    """Run Lloyd's algorithm on all starts; return the lowest-cost centres with no empty cluster."""
    means = ", ".join(f"sum(weight * {name}) / sum(weight)" for name in features)
    aggregates = to_aliased_columns(centre=f"array({means})", cost="sum(weight * gap)")
    best_centres, best_cost = starts[0], np.inf
    for _ in range(max_steps):
        clusters = (
            _place(points, features, starts)
            .groupBy("start", "cluster_id")
            .agg(*aggregates)
        )
        updated_starts = [list(centres) for centres in starts]
        costs = np.full((len(starts), len(best_centres)), np.inf)
        for start, cluster, centre, cost in clusters.collect():
            updated_starts[start][cluster], costs[start, cluster] = centre, cost
        total_costs = costs.sum(axis=1)
        previous_cost = best_cost
        if total_costs.min() < best_cost:
            best_centres = starts[total_costs.argmin()]
            best_cost = total_costs.min()
        if best_cost >= (1 - MIN_IMPROVEMENT) * previous_cost:
            return best_centres
        starts = updated_starts
    raise RuntimeError(f"The clusters did not settle in {max_steps} steps.")


def _place(df: DataFrame, features: Sequence[str], starts: list[Centres]) -> DataFrame:
    """Assign each row to its nearest centre, producing one row per ``start``.

    Adds the centre's ``cluster_id`` and the squared distance to it as ``gap``.
    """
    starts_literal = f"from_json('{json.dumps(starts)}', 'array<array<array<double>>>')"
    squared_distance = " + ".join(
        f"pow({name} - centre[{i}], 2)" for i, name in enumerate(features)
    )
    candidates = f"transform(centres, (centre, id) -> struct({squared_distance} AS gap, id AS cluster_id))"
    return df.selectExpr(
        "*", f"posexplode({starts_literal}) AS (start, centres)"
    ).selectExpr("* EXCEPT (centres)", f"inline(array(array_min({candidates})))")
