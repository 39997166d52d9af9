"""Stateful stream processing that tracks the closest report-station pairs per report number.

The UDFs are closures so that executors do not need this package installed.
"""

import json
import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

_CHANGE_SCHEMA = "division string, distance_km double, copies bigint"
_STATE_SCHEMA = "distance_km double, divisions array<string>, copies array<bigint>"


def closest_pair_changes(pairs_df: DataFrame) -> DataFrame:
    """Emit a closest-pair changelog from a stream of ``dr_no``, ``division`` and ``distance_km``.

    Each output row adds ``copies`` pairs, or retracts superseded pairs if ``copies`` is negative.
    Identical pairs are pre-aggregated before the shuffle. The state for each report number holds
    its minimum distance and a count per division at that distance.
    """
    # Spark converts every column to and from pandas for each key, which costs far more than the
    # state update. So encode each pair and its count as one JSON string, and emit one output array.
    change_columns = pd.Index(["division", "distance_km", "copies"])

    def preaggregate_pairs(batches):
        for batch in batches:
            pair_counts = (
                pa.table(batch)
                .group_by(batch.column_names)
                .aggregate([([], "count_all")])
            )
            pair_counts = pair_counts.filter(pair_counts["distance_km"].is_valid())
            fields = pair_counts.select(
                ["division", "distance_km", "count_all"]
            ).to_pydict()
            json_pairs = pa.array(map(json.dumps, zip(*fields.values())), pa.string())
            yield from pa.table(
                {"dr_no": pair_counts["dr_no"], "pair": json_pairs}
            ).to_batches()

    def update_state(_, pdf_iter, state):
        previous_km, divisions, counts = state.getOption or (math.inf, [], [])
        previous_counts = dict(zip(divisions, counts))
        min_km, closest_counts = previous_km, Counter(previous_counts)
        for pdf in pdf_iter:
            for _, json_pair in pdf.to_numpy():
                division, km, count = json.loads(json_pair)
                if km < min_km:
                    min_km, closest_counts = km, Counter()
                if km == min_km:
                    closest_counts[division] += count
        state.update((min_km, list(closest_counts), list(closest_counts.values())))
        changes = [
            (division, previous_km, -count)
            for division, count in previous_counts.items()
        ]
        changes += [
            (division, min_km, count) for division, count in closest_counts.items()
        ]
        if changes:
            yield pd.DataFrame(
                np.array(changes, object), columns=change_columns, dtype=object
            )

    projected_df = pairs_df.selectExpr(
        "dr_no", "division", "double(distance_km) AS distance_km"
    )
    grouped_by_report = projected_df.mapInArrow(
        preaggregate_pairs, "dr_no bigint, pair string"
    ).groupBy("dr_no")
    return grouped_by_report.applyInPandasWithState(
        update_state,
        _CHANGE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
