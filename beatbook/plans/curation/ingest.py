"""Ingest raw CSV extracts into the typed, curated table used by downstream reports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.parsing import read_date
from beatbook.operators.frames import run_concurrently
from beatbook.sources.csv_files import read_records
from beatbook.sources.curated import write_by_year, write_table
from beatbook.sources.schemas import union_extracts, cast_columns

DATE_COLUMNS = ("date_rptd", "date_occ")


def curate_extracts(
    extracts: Sequence[DataFrame],
    out_dir: str,
    file_format: str = "parquet",
    strict: bool = False,
    by_year: bool = False,
) -> DataFrame:
    """Union raw extracts by column position, cast the columns, and overwrite any existing output.

    Each input row produces one output row. Unparseable values become null, except that ``strict``
    raises on unparseable dates before the existing output is modified. ``by_year`` partitions the
    output by report year, so that single-year queries can prune the other partitions.
    """
    reports = union_extracts(extracts)
    if strict:
        _require_parseable_dates(reports)
    write = write_by_year if by_year else write_table
    return write(cast_columns(reports), out_dir, file_format)


def ingest_incidents(
    spark: SparkSession,
    extract_paths: Sequence[str],
    out_dir: str,
    file_format: str = "parquet",
    strict: bool = False,
    by_year: bool = False,
) -> DataFrame:
    """Ingest CSV extracts with headers into one curated Parquet or CSV table, and return it."""
    extracts = run_concurrently(
        spark, *(partial(read_records, spark, path) for path in extract_paths)
    )
    return curate_extracts(extracts, out_dir, file_format, strict, by_year)


def _require_parseable_dates(reports: DataFrame) -> None:
    has_invalid_date = " OR ".join(
        f"({c} != '' AND {read_date(c)} IS NULL)" for c in DATE_COLUMNS
    )
    invalid_row = (
        reports.filter(has_invalid_date).select("dr_no", *DATE_COLUMNS).first()
    )
    if invalid_row:
        raise ValueError(f"Unreadable date in {invalid_row.asDict()}.")
