"""Maintain a curated table partitioned by extract, so each extract can be reloaded on its own."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.operators.frames import count_by
from beatbook.sources import files
from beatbook.sources.csv_files import read_records
from beatbook.sources.folder import EXTRACTS
from beatbook.sources.schemas import CURATED_SCHEMA, cast_columns, with_report_names
from beatbook.sources.scratch import overwrite_table, truncate_lineage


def load_extract(extract: DataFrame, source: str, table_dir: str) -> None:
    """Cast a raw extract and overwrite its partition, leaving other partitions untouched.

    The whole partition is replaced, so the load is idempotent and can be rerun after a failure.
    """
    if source not in EXTRACTS:
        raise ValueError(
            f"Unknown extract {source!r}; choose from {', '.join(EXTRACTS)}."
        )
    overwrite_table(
        cast_columns(with_report_names(extract)), f"{table_dir}/source_extract={source}"
    )


def replace_extract_version(
    extract: DataFrame, source: str, table_dir: str
) -> DataFrame:
    """Load a new extract version and return before and after row counts per extract and year."""
    spark = extract.sparkSession
    counts_before = truncate_lineage(_count_stored_rows(spark, table_dir)).selectExpr(
        "*", "false AS is_after"
    )
    load_extract(extract, source, table_dir)
    counts_after = _count_stored_rows(spark, table_dir).selectExpr(
        "*", "true AS is_after"
    )
    return (
        counts_before.unionByName(counts_after)
        .groupBy("source_extract", "year")
        .agg(
            *to_aliased_columns(
                rows_before="sum(IF(is_after, 0, incidents))",
                rows_after="sum(IF(is_after, incidents, 0))",
            )
        )
        .filter("rows_after > 0")
    )


def reload_extract(
    spark: SparkSession, extract_path: str, out_dir: str, source: str = "current"
) -> DataFrame:
    """Reload one extract's partition from a republished CSV file and compare the row counts."""
    return replace_extract_version(read_records(spark, extract_path), source, out_dir)


def _count_stored_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    paths = [table_dir] if files.exists(spark, table_dir) else []
    table = spark.read.schema(f"{CURATED_SCHEMA}, source_extract string").parquet(
        *paths
    )
    return count_by(table, "source_extract", year="year(date_rptd)")
