"""Profile raw columns to detect missing values and format drift before loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns, quoted
from beatbook.sources.folder import EXTRACTS, DataFolder
from beatbook.sources.schemas import ANALYSIS_TYPES, TYPE_PARSERS


def profile_columns(
    extracts: DataFrame, sources: Sequence[str] = tuple(EXTRACTS)
) -> DataFrame:
    """Compute exact metrics per extract and column in one scan, parsing each distinct value once."""
    columns = [name for name in extracts.columns if name != "source_extract"]
    string_casts = ", ".join(f"string({quoted(name)})" for name in columns)
    value_counts = (
        extracts.selectExpr(
            "source_extract", f"posexplode(array({string_casts})) AS (position, value)"
        )
        .groupBy("source_extract", "position", "value")
        .agg(*to_aliased_columns(copies="count(*)"))
    )
    # Add a zero-count row per column so that empty extracts still appear in the result.
    placeholders = extracts.sparkSession.range(
        len(columns), numPartitions=1
    ).selectExpr(
        f"explode(array({', '.join(map(repr, sources))}))", "int(id)", "NULL", "0L"
    )

    parse_checks = " ".join(
        f"WHEN {position} THEN {TYPE_PARSERS[ANALYSIS_TYPES[name]]('value')} IS NULL"
        for position, name in enumerate(columns)
        if ANALYSIS_TYPES.get(name, "string") != "string"
    )
    is_unparseable = f"CASE position {parse_checks} END"
    metrics = {
        "row_count": "sum(copies)",
        "missing": "sum(IF(value IS NULL, copies, 0))",
        "distinct_values": "count(value)",
        "top_count": "max(IF(value IS NULL, 0, copies))",
        "max_length": "coalesce(max(length(value)), 0)",
        "unreadable": f"sum(IF(value IS NOT NULL AND {is_unparseable}, copies, 0))",
    }
    column_name_expr = f"array({', '.join(map(repr, columns))})[position]"
    return (
        value_counts.union(placeholders)
        .groupBy("source_extract", "position")
        .agg(*to_aliased_columns(**metrics))
        .selectExpr("source_extract", f"{column_name_expr} AS column_name", *metrics)
    )


def profile_extract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns of both extracts for nulls, cardinality, length and parse failures."""
    return profile_columns(DataFolder(spark, data_dir).extracts())
