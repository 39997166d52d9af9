"""RFC 4180 CSV with a header row: quotes are escaped by doubling, and backslashes are literal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.sources import files

DIALECT = {"quote": '"', "escape": '"'}

# Read options that round-trip ``write_csv`` output exactly. An explicit line separator stops the
# parser from auto-detecting one and then normalising line breaks inside fields.
MULTILINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}

# Files with quoted line breaks are not splittable across tasks, so cap the output file size.
ROWS_PER_FILE = 1_000_000

# Match any complete fields followed by a quoted field that is still open at the end of the line.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, **options
) -> DataFrame:
    """Read a CSV file or a folder of CSV files, each with a header row.

    Without a ``schema``, all columns are strings named from the header. With one, fields map to
    columns by position. Unless ``multiLine`` is set, each line is one record, so large files are
    splittable and an unclosed quote cannot consume subsequent lines.
    """
    reader = spark.read.options(header=True, mode="PERMISSIVE", **DIALECT, **options)
    return (reader.schema(schema) if schema else reader).csv(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with ``read_csv``, enabling multiline mode if quoted fields contain line breaks.

    Lines are scanned for unclosed quotes first, since only files without them are splittable. A
    quote that is never closed would consume subsequent records, so it raises an error.
    """
    quote_count_expr = "octet_length(value) - octet_length(replace(value, '\"', ''))"
    open_quote_row = (
        spark.read.text(path)
        .filter("contains(value, '\"')")
        .groupBy(*to_aliased_columns(file="_metadata.file_path"))
        .agg(
            *to_aliased_columns(
                opens=f"bool_or(value RLIKE r'{_UNCLOSED_QUOTE_PATTERN}')",
                odd=f"sum({quote_count_expr}) % 2",
            )
        )
        .filter("opens")
        .orderBy("odd", ascending=False)
        .first()
    )
    if open_quote_row is None:
        return read_csv(spark, path)
    if open_quote_row.odd:
        raise ValueError(f"{open_quote_row.file} has a quote that is never closed.")
    return read_csv(spark, path, multiLine=True, unescapedQuoteHandling="RAISE_ERROR")


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Overwrite ``path`` with CSV files with headers, preserving all text except NUL characters."""
    files.require_safe_to_overwrite(df.sparkSession, path)
    df.write.partitionBy(*partition_by).options(
        header=True,
        lineSep=MULTILINE_OPTIONS["lineSep"],
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=rows_per_file,
        partitionOverwriteMode="static",
        **DIALECT,
    ).csv(path, mode="overwrite")
