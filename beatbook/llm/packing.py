"""Best-fit decreasing sequence packing, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. The size
of the plan therefore depends only on the sequence length, not on the corpus (Krell et al.,
"Efficient sequence packing without cross-contamination", 2021).
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from beatbook.functions import to_aliased_columns, quoted
from beatbook.llm.stages import column, get_num_partitions, step_settings
from beatbook.sources.scratch import materialize

PIECES_PER_TASK = 100_000


class SlotRange(NamedTuple):
    """Slots for the pieces of one length with ranks in ``[first_rank, end_rank)``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """Consecutively numbered sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    length_column: str = "length",
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Each piece takes the slot planned for its rank among pieces of the same length. Ranks are
    ordered by row hash so that sequences mix unrelated documents. A frequent length is ranked in
    buckets of at most about ``pieces_per_task`` rows and half a shuffle partition.

    All columns pass through, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Duplicate rows each get a slot. A piece whose length is null or below 1 gets nulls,
    one longer than ``capacity`` raises ``ValueError``, and empty input returns no rows.
    """
    spark = pieces.sparkSession
    column_types = {
        quoted(name): dtype
        for name, dtype in pieces.drop("sequence_id", "offset").dtypes
    }
    length = greatest(column(length_column, "bigint"), lit(0)).alias("length")
    row_hash = xxhash64(
        *(name for name, dtype in column_types.items() if "map<" not in dtype)
    ).alias("lot")
    with step_settings(spark):
        materialized_df = materialize(
            pieces.select(length, row_hash, struct(*column_types).alias("piece"))
        )
    length_counts_df = materialized_df.groupBy(
        least("length", lit(capacity + 1))
    ).count()
    histogram = dict(length_counts_df.collect())
    if capacity + 1 in histogram:
        raise ValueError(
            f"Some pieces are longer than a sequence of {capacity} tokens."
        )

    slots_df = broadcast(
        _create_integer_df(spark, plan_slots(histogram, capacity), SlotRange._fields)
    )
    ranked_df = _rank_within_length(materialized_df, histogram, pieces_per_task)
    join_condition = expr(
        "ranked.length = slots.length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        ranked_df.alias("ranked")
        .join(slots_df.alias("slots"), join_condition, "left")
        .select(
            "piece.*",
            *to_aliased_columns(
                sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
                offset="first_offset + (rank - first_rank) % per_sequence * slots.length",
            ),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan slots for a length histogram using best-fit decreasing bin packing.

    Each length adds at most two sequence ranges, and placing it in a sequence more than halves the
    remaining capacity, so the plan has fewer than ``2 * capacity * log2(2 * capacity)`` entries.
    """
    plan, open_ranges, num_sequences = [], [], 0
    for length in sorted(filter(None, histogram), reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit_index = bisect_left(open_ranges, (length,))
            if best_fit_index < len(open_ranges):
                seq_range = open_ranges.pop(best_fit_index)
            else:
                seq_range = _SequenceRange(
                    capacity, num_sequences, -(-remaining // (capacity // length))
                )
                num_sequences += seq_range.count
            per_sequence = min(seq_range.room // length, remaining)
            num_used = min(seq_range.count, remaining // per_sequence)
            end_rank = rank + num_used * per_sequence
            plan.append(
                SlotRange(
                    length,
                    rank,
                    end_rank,
                    seq_range.first,
                    per_sequence,
                    capacity - seq_range.room,
                )
            )
            rank = end_rank
            insort(
                open_ranges,
                _SequenceRange(
                    seq_range.room - per_sequence * length, seq_range.first, num_used
                ),
            )
            if num_used < seq_range.count:
                insort(
                    open_ranges,
                    _SequenceRange(
                        seq_range.room,
                        seq_range.first + num_used,
                        seq_range.count - num_used,
                    ),
                )
    return plan


def _rank_within_length(
    materialized_df: DataFrame, histogram: Mapping[int, int], pieces_per_task: int
) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths to avoid skew."""
    shuffle_partitions = int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_size = min(
        pieces_per_task,
        get_num_partitions(sum(histogram.values()), 2 * shuffle_partitions),
    )
    bucket_counts = [
        (length, get_num_partitions(count, bucket_size))
        for length, count in histogram.items()
    ]
    bucket_counts = broadcast(
        _create_integer_df(
            materialized_df.sparkSession, bucket_counts, ("length", "parts")
        )
    )
    # The file row index spreads duplicate rows over buckets and is stable across task retries.
    salted_df = (
        materialized_df.selectExpr("*", "_metadata.row_index AS place")
        .join(bucket_counts, "length")
        .selectExpr(
            "length", "lot", "piece", "pmod(xxhash64(lot, place), parts) AS part"
        )
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY part) - count AS earlier"
    )
    offsets_df = (
        salted_df.groupBy("length", "part")
        .count()
        .selectExpr("length", "part", offset_expr)
    )
    rank_expr = "earlier + row_number() OVER (PARTITION BY length, part ORDER BY lot) - 1 AS rank"
    return salted_df.join(offsets_df, ["length", "part"]).selectExpr(
        "length", "piece", rank_expr
    )


def _create_integer_df(
    spark: SparkSession, rows: list[tuple], names: tuple[str, ...]
) -> DataFrame:
    columns = np.array(rows, dtype=np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names=names))
