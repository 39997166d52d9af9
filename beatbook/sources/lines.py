"""Read delivered text files into DataFrames of numbered lines."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatbook.functions import to_aliased_columns
from beatbook.operators.joins import join_lookup
from beatbook.sources import files
from beatbook.sources.scratch import materialize


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return a column with each row's source file path, relative to ``folder``."""
    depth = files.qualify_path(spark, folder).rstrip("/").count("/") + 1
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    return expr(f"regexp_replace({path_expr}, '^([^/]*/){{{depth}}}', '') AS file_name")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``file_name`` of every file under ``folder`` without opening any."""
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files_df.select(relative_file_path(spark, folder))


def read_lines(
    spark: SparkSession, folder: str, file_names: Iterable[str] | None = None
) -> DataFrame:
    """Read text files as rows of ``file_name``, 1-based ``line_no`` and ``raw_line``.

    Reads every file under ``folder`` unless ``file_names`` is given. Large files are read as
    parallel input splits. Lines are numbered within each split, then offset by the cumulative
    line count of the preceding splits.
    """
    paths = (
        [folder] if file_names is None else [f"{folder}/{name}" for name in file_names]
    )
    lines_df = materialize(
        spark.read.text(
            list(map(files.literal, paths)), recursiveFileLookup=True
        ).select(
            relative_file_path(spark, folder),
            *to_aliased_columns(
                piece="_metadata.file_block_start",
                id="monotonically_increasing_id()",
                raw_line="value",
            ),
        )
    )
    split_stats_df = lines_df.groupBy("file_name", "piece").agg(
        *to_aliased_columns(lines="count(*)", last_id="max(id)")
    )
    offset_expr = "sum(lines) OVER (PARTITION BY file_name ORDER BY piece) - last_id"
    offsets_df = materialize(
        split_stats_df.select(
            "file_name", "piece", *to_aliased_columns(shift=offset_expr)
        )
    )
    return join_lookup(lines_df, offsets_df, ["file_name", "piece"]).selectExpr(
        "file_name", "id + shift AS line_no", "raw_line"
    )
