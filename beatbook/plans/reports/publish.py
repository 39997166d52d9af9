"""One run from the raw extracts to the eight stored reports, which can be stopped and resumed."""

import hashlib
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.operators.frames import run_concurrently, union_by_name
from beatbook.plans.reports import dayparts, descent, distance, months
from beatbook.sources import files
from beatbook.sources.curated import write_by_year
from beatbook.sources.folder import CURATED_SUBFOLDER, EXTRACTS, DataFolder
from beatbook.sources.schemas import union_extracts, cast_columns
from beatbook.sources.scratch import (
    overwrite_table,
    create_scratch_dir,
    truncate_lineage,
)

REPORTS = (
    months.top_months_per_year,
    dayparts.street_dayparts,
    descent.descent_lowest_income,
    descent.descent_highest_income,
)
# Each kind of pair is found once, and gives a report by year and one by division.
DISTANCE_PAIRS = {
    "assigned": distance.assigned_firearm_pairs,
    "nearest": distance.nearest_firearm_pairs,
}
DISTANCE_REPORTS = (distance.distance_by_year, distance.distance_by_division)
_INPUT_TABLES = (*EXTRACTS.values(), "geocodes", "zip_income", "stations")


def publish_all_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the extracts, store the eight standing reports, and return a manifest of them.

    ``out_dir`` receives ``incidents`` by year, ``reports/NAME`` and ``manifest``. A folder is
    marked as finished, for this edition of the inputs, only after it has been written. A rerun
    replaces just the unmarked folders, so it completes a stopped run and redoes a stale one.
    """
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or create_scratch_dir(spark, "reports")
    curated_dir = f"{out_dir}/{CURATED_SUBFOLDER}"
    marker = f"_FINISHED_{_fingerprint_inputs(data)}"

    def stored(path: str, build: Callable[[], DataFrame]) -> DataFrame:
        if files.exists(spark, f"{path}/{marker}"):
            return spark.read.parquet(path)
        table = overwrite_table(build(), path)
        files.touch(spark, f"{path}/{marker}")
        return table

    def publish(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return _build_manifest_row(name, stored(f"{out_dir}/reports/{name}", build))

    def publish_report(report: Callable[..., DataFrame]) -> DataFrame:
        return publish(
            report.__name__, partial(report, spark, data_dir, curated_dir=curated_dir)
        )

    def publish_distances(kind: str) -> DataFrame:
        curated = DataFolder(spark, data_dir, curated_dir)
        pairs = cache(
            lambda: truncate_lineage(
                distance.aggregate_pairs(DISTANCE_PAIRS[kind](curated))
            )
        )
        return union_by_name(
            publish(f"{kind}_{report.__name__}", lambda report=report: report(pairs()))
            for report in DISTANCE_REPORTS
        )

    if not files.exists(spark, f"{curated_dir}/{marker}"):
        write_by_year(
            cast_columns(union_extracts(list(map(data.table, EXTRACTS.values())))),
            curated_dir,
        )
        files.touch(spark, f"{curated_dir}/{marker}")
    rows = run_concurrently(
        spark,
        *(partial(publish_report, report) for report in REPORTS),
        *(partial(publish_distances, kind) for kind in DISTANCE_PAIRS),
    )
    return stored(f"{out_dir}/manifest", lambda: union_by_name(rows).coalesce(1))


def _fingerprint_inputs(data: DataFolder) -> str:
    """A name for the present state of the input files, which changes when they do."""
    state = [
        files.get_path_signature(data.spark, data.location(name))
        for name in _INPUT_TABLES
    ]
    return hashlib.sha256(repr((data.path, state)).encode()).hexdigest()[:16]


def _build_manifest_row(name: str, report: DataFrame) -> DataFrame:
    has_distances = "average_distance" in report.columns
    count = "total_crimes" if has_distances else "crime_total"
    mean = (
        f"sum(average_distance * {count}) / sum({count})"
        if has_distances
        else "double(NULL)"
    )
    return report.agg(
        *to_aliased_columns(
            report=f"'{name}'",
            row_count="count(*)",
            incidents=f"coalesce(sum({count}), 0)",
            mean_distance=mean,
        )
    )
