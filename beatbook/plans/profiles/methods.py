"""Frequent itemset mining on method codes."""

import math

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import double, to_aliased_columns
from beatbook.functions.codes import method_codes
from beatbook.operators.itemsets import find_frequent_itemsets
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import checkpoint

MIN_INCIDENTS = 5


def find_frequent_method_sets(
    incidents: DataFrame, one_in: int = 200, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two or more method codes.

    Minimum support is ``1 / one_in`` of the reports that have codes, and at least ``MIN_INCIDENTS``.
    ``lift`` is the ratio of observed support to the support expected if the codes were independent.
    """
    baskets = checkpoint(
        incidents.groupBy(*to_aliased_columns(items=method_codes()))
        .agg(*to_aliased_columns(copies="count(*)"))
        .filter("size(items) > 0")
    )
    num_reports = baskets.selectExpr("coalesce(sum(copies), 0)").first()[0]
    min_support = max(MIN_INCIDENTS, math.ceil(num_reports / one_in))
    return (
        find_frequent_itemsets(baskets, min_support, max_size)
        .filter("size(items) > 1")
        .select(
            *to_aliased_columns(
                codes="array_join(items, ' ')",
                set_size="size(items)",
                incidents="support",
                lift=f"support * pow({double(num_reports)}, size(items) - 1) / chance",
            )
        )
    )


def frequent_method_sets(
    spark: SparkSession, data_dir: str, one_in: int = 200, max_size: int = 4
) -> DataFrame:
    """Find combinations of method codes that frequently co-occur in a report."""
    incidents = DataFolder(spark, data_dir).incidents("mocodes", where="mocodes != ''")
    return find_frequent_method_sets(incidents, one_in, max_size)
