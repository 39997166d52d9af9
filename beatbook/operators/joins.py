"""Fact-to-lookup equi-joins that check the lookup's size before broadcasting it."""

import math
import re
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from beatbook.functions import to_aliased_columns
from beatbook.sources.scratch import estimate_size_bytes, materialize

JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")

# Size limit for explicitly requested broadcasts, which may exceed Spark's auto-broadcast threshold.
REQUESTED_BROADCAST_BYTES = 64 * 2**20
HOT_KEY_SAMPLE_FRACTION = 0.01

_BYTES_PER_UNIT = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


class KeySample:
    """A sample of fact join keys shared across joins, computed only if a salted join needs it."""

    def __init__(self, keys: DataFrame):
        self._keys = keys

    @cached_property
    def rows(self) -> DataFrame:
        """The sampled keys."""
        return materialize(self._keys.sample(HOT_KEY_SAMPLE_FRACTION, seed=0))


def choose_join_strategy(lookup: DataFrame, requested: str | None = None) -> str | None:
    """Return the join hint for ``lookup``, or None to let Spark choose a shuffle join.

    A requested strategy is either used or rejected with a ``ValueError``; there is no fallback.
    """
    if requested is None:
        return (
            "broadcast"
            if estimate_size_bytes(lookup) <= _get_broadcast_threshold(lookup)
            else None
        )
    if requested not in JOIN_STRATEGIES:
        choices = ", ".join(JOIN_STRATEGIES)
        raise ValueError(f"Unknown join strategy {requested!r}; choose from {choices}.")
    if (
        requested == "broadcast"
        and (size := estimate_size_bytes(lookup)) > REQUESTED_BROADCAST_BYTES
    ):
        raise ValueError(
            f"A lookup of {size:,} bytes is too large to broadcast; "
            f"the limit is {REQUESTED_BROADCAST_BYTES:,}. Choose another strategy."
        )
    return requested


def materialize_if_large(lookup: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Store a lookup that seems too large to broadcast, since its files then tell its true size."""
    max_bytes = _get_broadcast_threshold(lookup) if max_bytes is None else max_bytes
    return materialize(lookup) if estimate_size_bytes(lookup) > max_bytes else lookup


def _prepare_lookup(
    lookup: DataFrame, requested: str | None
) -> tuple[DataFrame, str | None]:
    if requested == "broadcast":
        lookup = materialize_if_large(lookup, REQUESTED_BROADCAST_BYTES)
    return lookup, choose_join_strategy(lookup, requested)


def _get_broadcast_threshold(df: DataFrame) -> int:
    """Parse the session's auto-broadcast threshold (e.g. ``10MB``) to bytes; -1 means disabled."""
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return int(number) * _BYTES_PER_UNIT[unit]


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
    sample: KeySample | None = None,
) -> DataFrame:
    """Join facts to a lookup, broadcasting it if it is small and salting hot keys otherwise.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Without a ``sample``, detecting
    hot keys takes an extra pass over the facts.
    """
    lookup, hint = _prepare_lookup(lookup, strategy)
    if hint in ("broadcast", "shuffle_replicate_nl"):
        return facts.join(lookup.hint(hint), list(on), how)
    return salted_join(facts, lookup, on, how, hint, sample)


def join_preaggregated(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Join facts for counting only; each output row represents ``copies`` identical joined rows.

    Duplicates on each side are pre-aggregated before any shuffle, which reduces a hot key to its
    few distinct rows. Pass only the columns that the count needs.
    """
    lookup = lookup.groupBy(*lookup.columns).agg(
        *to_aliased_columns(_matches="count(*)")
    )
    lookup, hint = _prepare_lookup(lookup, strategy)
    if hint == "broadcast":
        fact_counts = facts.selectExpr("*", "1L AS _facts")
    else:
        fact_counts = facts.groupBy(*facts.columns).agg(
            *to_aliased_columns(_facts="count(*)")
        )
    return fact_counts.join(
        lookup.hint(hint) if hint else lookup, list(on), how
    ).selectExpr(
        "* EXCEPT (_facts, _matches)", "_facts * coalesce(_matches, 1) AS copies"
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hint: str | None = None,
    sample: KeySample | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its share of the fact rows.

    Only lookup rows with hot keys are replicated. The salt comes from the fact's input partition
    ID, which splits up identical rows and stays deterministic across task retries.
    """
    hot_keys = {} if facts.isStreaming else _find_hot_keys(facts, on, sample)
    if hot_keys:
        salt_counts = pa.table(
            {"_key": list(hot_keys), "_tasks": list(hot_keys.values())}
        )
        salt_counts = broadcast(facts.sparkSession.createDataFrame(salt_counts))
        # Equal keys produce the same hash only if they have the same type.
        fact_types = dict(facts.dtypes)
        join_key = ", ".join(f"try_cast({name} AS {fact_types[name]})" for name in on)

        def with_salt(df: DataFrame, salt: str) -> DataFrame:
            keyed = df.selectExpr("*", f"xxhash64({join_key}) AS _key").join(
                salt_counts, "_key", "left"
            )
            return keyed.selectExpr("* EXCEPT (_key, _tasks)", f"{salt} AS _salt")

        facts = with_salt(facts, "pmod(spark_partition_id(), coalesce(_tasks, 1))")
        lookup = with_salt(lookup, "explode(sequence(0L, coalesce(_tasks, 1) - 1))")
        on = [*on, "_salt"]
    return facts.join(lookup.hint(hint) if hint else lookup, list(on), how).drop(
        "_salt"
    )


def _find_hot_keys(
    facts: DataFrame, on: Sequence[str], sample: KeySample | None
) -> dict[int, int]:
    """Map the hash of each key too frequent for one shuffle partition to its task count.

    There are fewer hot keys than partitions. They are detected from a sample, which can affect a
    join's load balance but never its result. Each key gets twice as many tasks as it would fill,
    because it shares them with other keys.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = (
        sample.rows
        if sample
        else facts.select(*on).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    )
    hashes = keys.selectExpr(f"xxhash64({', '.join(on)}) AS _key")
    top_key_counts = dict(
        hashes.rollup("_key").count().orderBy(desc("count")).take(num_partitions + 1)
    )
    total = top_key_counts.pop(None, 0)
    tasks_per_key = {
        key: math.ceil(count * num_partitions / total)
        for key, count in top_key_counts.items()
    }
    return {key: 2 * tasks for key, tasks in tasks_per_key.items() if tasks > 1}
