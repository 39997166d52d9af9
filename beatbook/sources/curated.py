"""I/O for the curated incident table: Parquet to preserve types, or CSV with headers for other tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.sources import files
from beatbook.sources.csv_files import MULTILINE_OPTIONS, read_csv, write_csv
from beatbook.sources.schemas import (
    CURATED_SCHEMA,
    CURATED_TYPES,
    to_ddl_schema,
    with_standard_names,
)
from beatbook.sources.scratch import overwrite_table

FILE_FORMATS = ("parquet", "csv")
YEAR_PARTITION_COLUMN = "report_year"
# The compaction staging folder inside a table, and the marker present while files are swapped.
COMPACTION_FOLDER = "_compaction"
SWAP_MARKER = "_SWAPPING"


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and read the table back with the same column types."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FILE_FORMATS)}."
        )
    if file_format == "parquet":
        return overwrite_table(rows, path, partition_by)
    write_csv(rows, path, partition_by)
    return read_csv(
        rows.sparkSession, path, to_ddl_schema(dict(rows.dtypes)), **MULTILINE_OPTIONS
    )


def write_by_year(
    incidents: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write with ``write_table``, partitioned by report year (``unknown`` for undated incidents)."""
    partition_expr = (
        f"coalesce(string(year(date_rptd)), 'unknown') AS {YEAR_PARTITION_COLUMN}"
    )
    written_df = write_table(
        incidents.selectExpr("*", partition_expr),
        path,
        file_format,
        [YEAR_PARTITION_COLUMN],
    )
    return written_df.drop(YEAR_PARTITION_COLUMN)


def read_curated(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Read a curated Parquet or CSV table with typed columns.

    ``year`` only prunes partitions; it has no effect if the table is not partitioned by year.
    """
    if any(files.glob_paths(spark, path, f"{COMPACTION_FOLDER}/*/{SWAP_MARKER}")):
        raise RuntimeError(
            f"A compaction of {path} is running, or was stopped and must be rerun."
        )
    if any(files.glob_paths(spark, path, f"{{*.csv,{YEAR_PARTITION_COLUMN}=*/*.csv}}")):
        column_names = with_standard_names(read_csv(spark, path)).columns
        schema = to_ddl_schema(
            {name: CURATED_TYPES.get(name, "string") for name in column_names}
        )
        df = read_csv(spark, path, schema, **MULTILINE_OPTIONS)
    elif files.exists(spark, f"{path}/_SUCCESS") and not any(
        files.glob_paths(spark, path, "[^_.]*")
    ):
        # An empty partitioned table has no data files to infer the schema from.
        df = spark.read.schema(CURATED_SCHEMA).parquet(path)
    else:
        df = spark.read.parquet(path)
    if year is not None and YEAR_PARTITION_COLUMN in df.columns:
        df = df.filter(f"{YEAR_PARTITION_COLUMN} = '{year:d}'")
    return df.drop(YEAR_PARTITION_COLUMN)
