"""Approximate distinct counts of places and reports, from storable, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.operators.sketches import aggregate_sketches
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import checkpoint, overwrite_table, create_scratch_dir

# 2**14 buckets give both HyperLogLog and Theta sketches a standard error of 0.8%.
LOG2_BUCKETS = 14

_PLACE_HASH_EXPR = "xxhash64(lat, lon)"


def sketch_years_and_areas(incidents: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of places and reports per report year and area."""
    return aggregate_sketches(
        incidents.dropna(subset=["date_rptd", "area"]),
        {"year": "year(date_rptd)", "area": "area"},
        place_sketch=(
            f"hll_sketch_agg({_PLACE_HASH_EXPR}, {LOG2_BUCKETS})",
            "hll_union_agg(place_sketch)",
        ),
        report_sketch=(
            f"hll_sketch_agg(dr_no, {LOG2_BUCKETS})",
            "hll_union_agg(report_sketch)",
        ),
    )


def estimate_with_totals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts over a cube of year and area; null marks a rolled-up dimension."""
    return sketches.cube("year", "area").agg(
        *to_aliased_columns(
            incidents="sum(incidents)",
            places="hll_sketch_estimate(hll_union_agg(place_sketch))",
            distinct_reports="hll_sketch_estimate(hll_union_agg(report_sketch))",
        )
    )


def estimate_overlaps(incidents: DataFrame) -> DataFrame:
    """Estimate the union and intersection of places per report year pair, using Theta sketches."""
    theta_aggs = (
        f"theta_sketch_agg({_PLACE_HASH_EXPR}, {LOG2_BUCKETS})",
        f"theta_union_agg(sketch, {LOG2_BUCKETS})",
    )
    dated_incidents = incidents.filter("date_rptd IS NOT NULL")
    sketches = checkpoint(
        aggregate_sketches(
            dated_incidents, {"year": "year(date_rptd)"}, sketch=theta_aggs
        )
    )
    year_pairs = sketches.withColumn(
        "years", sketches.selectExpr("collect_list(year)").scalar()
    )
    year_pairs = year_pairs.selectExpr(
        "year AS year_a",
        "explode(filter(years, y -> y > year)) AS year_b",
        "sketch AS a",
    )
    union_expr = f"theta_sketch_estimate(theta_union(a, b, {LOG2_BUCKETS}))"
    intersection_expr = "theta_sketch_estimate(theta_intersection(a, b))"
    return (
        year_pairs.join(sketches.selectExpr("year AS year_b", "sketch AS b"), "year_b")
        .select(
            "year_a",
            "year_b",
            *to_aliased_columns(either_places=union_expr, shared=intersection_expr),
        )
        .selectExpr(
            "* EXCEPT (shared)", "least(shared, either_places) AS shared_places"
        )
        .selectExpr("*", "shared_places / either_places AS overlap")
    )


def approx_distinct_places(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sketches per year and area, and estimate distinct places and reports from them."""
    incidents = DataFolder(spark, data_dir).located_incidents(
        "date_rptd", "area", "dr_no"
    )
    out_dir = out_dir or create_scratch_dir(spark, "sketches")
    return estimate_with_totals(
        overwrite_table(sketch_years_and_areas(incidents), out_dir)
    )


def approx_place_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each pair of years, how many places had incidents in both."""
    return estimate_overlaps(DataFolder(spark, data_dir).located_incidents("date_rptd"))
