"""Level-wise mining of frequent itemsets up to a maximum size."""

from pyspark.sql import DataFrame

from beatbook.functions import to_aliased_columns
from beatbook.operators.frames import union_by_name
from beatbook.operators.joins import join_lookup
from beatbook.sources.scratch import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return the itemsets, as ``items``, that occur in at least ``min_support`` baskets.

    Each basket has sorted, distinct ``items`` and is weighted by ``copies``. Each result row
    includes ``support`` and ``chance``, the product of the individual items' supports.

    Only frequent itemsets are extended, and only with later items from the baskets that contain
    them. This avoids enumerating every subset of a large basket and, unlike FP-growth, stops at
    ``max_size`` even if a large basket is itself frequent. Infrequent items are pruned first, and
    each level starts from the previous level's materialized occurrences.
    """

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        return occurrences.selectExpr(
            "*", "posexplode(later) AS (at, item)"
        ).selectExpr("copies", "concat(items, array(item)) AS items", "later", "at")

    def filter_by_support(candidates: DataFrame) -> DataFrame:
        counts = candidates.groupBy("items").agg(
            *to_aliased_columns(support="sum(copies)")
        )
        return materialize(counts.filter(f"support >= {min_support:d}"))

    candidates = extend_itemsets(
        baskets.selectExpr("copies", "slice(items, 1, 0) AS items", "items AS later")
    )
    levels = [filter_by_support(candidates)]
    # A basket's copies are counted once per retained item, so divide by the item count.
    pruned_baskets = (
        join_lookup(candidates, levels[0], ["items"], "left_semi")
        .groupBy("later")
        .agg(
            *to_aliased_columns(
                kept="sort_array(collect_set(items[0]))", total="sum(copies)"
            )
        )
        .groupBy(*to_aliased_columns(later="kept"))
        .agg(*to_aliased_columns(copies="sum(total DIV size(kept))"))
    )
    frequent = extend_itemsets(
        materialize(pruned_baskets).selectExpr("*", "slice(later, 1, 0) AS items")
    )
    while len(levels) < max_size and not levels[-1].isEmpty():
        suffix_expr = "slice(later, at + 2, size(later)) AS later"
        occurrences = frequent.selectExpr("copies", "items", suffix_expr).filter(
            "size(later) > 0"
        )
        candidates = extend_itemsets(
            materialize(occurrences) if len(levels) > 1 else occurrences
        )
        levels.append(filter_by_support(candidates))
        frequent = join_lookup(candidates, levels[-1], ["items"], "left_semi")

    item_supports = levels[0].selectExpr(
        "items[0] AS item", "double(support) AS item_support"
    )
    exploded_itemsets = union_by_name(levels).selectExpr("*", "explode(items) AS item")
    support_product = "aggregate(collect_list(item_support), 1D, (product, factor) -> product * factor)"
    return (
        exploded_itemsets.join(item_supports, "item")
        .groupBy("items", "support")
        .agg(*to_aliased_columns(chance=support_product))
    )
