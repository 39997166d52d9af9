"""Test joins, ranking, windows, connected components and itemsets against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from beatbook.operators import joins
from beatbook.operators.components import connected_components
from beatbook.operators.frames import (
    with_columns_evaluated_once,
    select_by_position,
    repartition_across_cores,
)
from beatbook.operators.itemsets import find_frequent_itemsets
from beatbook.operators.ordering import with_global_row_number, with_window_columns
from beatbook.operators.ranking import (
    filter_group_minimum,
    filter_weighted_group_minimum,
    top_k,
)
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    create_df,
    group_by_label,
    find_connected_components,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where half the rows share one hot key and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 1000 END AS key"
    return spark.range(40_000, numPartitions=16).selectExpr(key_expr)


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_facts, how):
    lookup_df = spark.range(600).selectExpr("int(id % 500) AS key", "id AS label")
    with settings(spark, LARGE_DATA_CONFIG):
        salted_df = joins.join_lookup(skewed_facts, lookup_df, ["key"], how)
        assert "_salt" in get_physical_plan(salted_df)
        assert_same_rows(salted_df, skewed_facts.join(lookup_df, "key", how))


def test_salted_join_reduces_partition_skew(spark, skewed_facts):
    lookup_df = spark.range(1000).selectExpr("id AS key")
    with settings(spark, LARGE_DATA_CONFIG):
        assert largest_partition_share(skewed_facts.join(lookup_df, "key")) > 0.5
        assert (
            largest_partition_share(joins.join_lookup(skewed_facts, lookup_df, ["key"]))
            < 0.25
        )


def test_broadcasts_only_small_lookups(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**10)
    assert joins.choose_join_strategy(small_df) == "broadcast"
    assert joins.choose_join_strategy(large_df) is None


def test_explicit_broadcast_checks_actual_size_and_raises_if_too_large(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "REQUESTED_BROADCAST_BYTES", 50_000)
    facts_df = spark.range(10)
    lookup_df = spark.range(100_000).selectExpr("id", "xxhash64(id) AS label")
    with settings(spark, LARGE_DATA_CONFIG):
        joined_df = joins.join_lookup(
            facts_df, lookup_df.filter("id < 7"), ["id"], strategy="broadcast"
        )
        assert (
            "BroadcastHashJoin" in get_physical_plan(joined_df)
            and joined_df.count() == 7
        )
        with pytest.raises(ValueError, match="too large to broadcast"):
            joins.join_lookup(facts_df, lookup_df, ["id"], strategy="broadcast")


def test_key_sample_is_reused_across_joins(spark, skewed_facts):
    sample = joins.KeySample(skewed_facts)
    lookup_df = spark.range(1000).selectExpr("id AS key")
    unreadable_df = skewed_facts.filter("raise_error('The facts were read.') IS NULL")
    with settings(spark, LARGE_DATA_CONFIG):
        for how in ("inner", "left_anti"):
            joined_df = joins.join_lookup(
                unreadable_df, lookup_df, ["key"], how, sample=sample
            )
            assert "_salt" in get_physical_plan(joined_df)


def test_repartition_uses_more_partitions_than_cores_for_large_input(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        small_plan, large_plan = (
            get_physical_plan(repartition_across_cores(spark.range(n), "id"))
            for n in (10, 2**31)
        )
    assert (
        f", {spark.sparkContext.defaultParallelism})" in small_plan
        and ", 1024)" in large_plan
    )


def test_preaggregated_join_multiplies_counts_for_hot_key_on_both_sides(
    spark, skewed_facts
):
    lookup_df = spark.range(1_000_000).selectExpr("7L AS key")
    with settings(spark, LARGE_DATA_CONFIG):
        assert collect_sorted_rows(
            joins.join_preaggregated(skewed_facts, lookup_df, ["key"])
        ) == [(7, 20_040_000_000)]


def test_filter_does_not_recompute_column_evaluated_once(spark):
    df = with_columns_evaluated_once(spark.range(10), costly="sinh(id)").filter(
        "costly > 1 AND costly < 99"
    )
    assert get_physical_plan(df).count("SINH") == 1


def test_select_by_position_handles_duplicate_and_dotted_column_names(spark):
    df = spark.sql("SELECT 1 AS `a.b`, 2 AS x, 3 AS x")
    assert collect_sorted_rows(select_by_position(df, last=2, first=0)) == [(3, 1)]
    with pytest.raises(ValueError, match="outside"):
        select_by_position(df, beyond=3)


def test_top_k_excludes_null_values_unless_keep_nulls_is_set(spark):
    df = create_df(
        spark, "key string, value int", [("a", None), (None, 1), ("b", 1), ("c", 9)]
    )
    assert top_k(df, "value", "key", 2).collect() == [("c", 9, 1), ("b", 1, 2)]
    assert top_k(df, "value", "key", 2, ascending=True).collect() == [
        ("b", 1, 1),
        (None, 1, 2),
    ]
    assert (
        top_k(df, "value", "key", 1, ascending=True, keep_nulls=True).first().key == "a"
    )


def test_group_minimum_keeps_ties_and_drops_nulls(spark):
    rows = [(1, None), (1, 1), (1, 1), (1, 2), (2, 5), (3, None)]
    df = create_df(spark, "id int, value int", rows)
    assert collect_sorted_rows(filter_group_minimum(df, "id", "value")) == [
        (1, 1),
        (1, 1),
        (2, 5),
    ]
    weighted_df = df.selectExpr("*", "1L AS copies")
    assert collect_sorted_rows(
        filter_weighted_group_minimum(weighted_df, "id", "value")
    ) == [(1, 1, 2), (2, 5, 1)]


def test_global_row_number_follows_sort_order_without_partition_skew(
    spark, skewed_facts
):
    with settings(spark, LARGE_DATA_CONFIG):
        numbered_df = with_global_row_number(skewed_facts, [asc_nulls_last("key")], "n")
        assert largest_partition_share(numbered_df) < 0.25
        row_numbers, keys = zip(*numbered_df.collect(), strict=True)
    assert row_numbers == tuple(range(1, 40_001))
    assert list(keys) == sorted(keys, key=lambda key: (key is None, key))


def test_window_columns_match_native_window_when_group_spans_partitions(spark):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 5 WHEN id % 2 = 0 THEN id % 40 END AS key",
        "id * 7919 % 3001 AS at",
        "IF(id % 5 = 0 OR id * 7919 % 3001 BETWEEN 900 AND 2000, NULL, id % 97) AS value",
    )
    window = "OVER (PARTITION BY key ORDER BY at)"
    running_aggs = {
        aggregate: (aggregate, "value") for aggregate in ("sum", "min", "max")
    }
    expected_exprs = [
        f"{func}(value) {window} AS {func}" for func in (*running_aggs, "lead")
    ]
    assert_same_rows(
        with_window_columns(df, ["key"], ["at"], running_aggs, {"lead": "value"}),
        df.selectExpr("*", *expected_exprs),
    )
    with settings(spark, LARGE_DATA_CONFIG):
        result_df = with_window_columns(
            df, ["key"], ["at"], running_aggs, {"lead": "value"}
        )
        assert_same_rows(result_df, df.selectExpr("*", *expected_exprs))


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, leaf) for leaf in range(1001, 1150)),
    ]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    noisy_edges_df = create_df(
        spark, "a bigint, b bigint", edges + edges[:20] + [(9000, 9000)]
    )
    labels = connected_components(noisy_edges_df, edges_per_task).collect()
    assert group_by_label(labels) == find_connected_components(edges)
    assert len(labels) == len({row.node for row in labels})


def test_frequent_itemsets_respect_max_size_with_large_frequent_basket(spark):
    rng = random.Random(2)
    baskets = [
        (sorted(rng.sample("abcdefgh", rng.randint(1, 5))), 1) for _ in range(80)
    ]
    baskets.append(([f"x{item:02d}" for item in range(45)], 9))
    support_counts = Counter()
    for items, count in baskets:
        for size in (1, 2, 3):
            support_counts.update(dict.fromkeys(combinations(items, size), count))
    itemsets_df = find_frequent_itemsets(
        create_df(spark, "items array<string>, copies bigint", baskets), 6, 3
    )
    assert {tuple(row["items"]): row.support for row in itemsets_df.collect()} == {
        items: support for items, support in support_counts.items() if support >= 6
    }
