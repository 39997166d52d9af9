"""Report schemas, with helpers to standardize column names and cast raw columns."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from beatbook.functions import to_aliased_columns, quoted
from beatbook.functions.parsing import (
    read_bigint,
    read_date,
    read_double,
    read_int,
    read_text,
)
from beatbook.operators.frames import with_columns_evaluated_once

# Report columns in extract order, mapped to their types in the curated table.
CURATED_TYPES = {
    "dr_no": "bigint",
    "date_rptd": "date",
    "date_occ": "date",
    "time_occ": "string",
    "area": "string",
    "area_name": "string",
    "rpt_dist_no": "string",
    "crm_class": "string",
    "crm_cd": "string",
    "crm_cd_desc": "string",
    "mocodes": "string",
    "vict_age": "int",
    "vict_sex": "string",
    "vict_descent": "string",
    "premis_cd": "string",
    "premis_desc": "string",
    "weapon_used_cd": "string",
    "weapon_desc": "string",
    "case_status": "string",
    "location_text": "string",
    "cross_street": "string",
    "lat": "double",
    "lon": "double",
}
REPORT_COLUMNS = tuple(CURATED_TYPES)
DETAIL_COLUMNS = REPORT_COLUMNS[1:]

# The curated table keeps an area's leading zero; analyses compare areas as numbers.
ANALYSIS_TYPES = {**CURATED_TYPES, "area": "int"}

# Alternative snake_case header names, mapped to the standard column names above.
HEADER_SYNONYMS = {
    "area_id": "area",
    "part_1_2": "crm_class",
    "status": "case_status",
    "location": "location_text",
}

TYPE_PARSERS = {
    "string": read_text,
    "int": read_int,
    "bigint": read_bigint,
    "double": read_double,
    "date": read_date,
}


def to_ddl_schema(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(
        f"{quoted(name)} {sql_type}" for name, sql_type in column_types.items()
    )


CURATED_SCHEMA = to_ddl_schema(CURATED_TYPES)
TEXT_SCHEMA = to_ddl_schema(dict.fromkeys(REPORT_COLUMNS, "string"))


def standardize_column_name(header: str) -> str:
    """Convert a CSV header to its standard column name, e.g. ``Date Rptd`` to ``date_rptd``."""
    name = "_".join(re.findall(r"[^\W_]+", header.lower()))
    return HEADER_SYNONYMS.get(name, name)


def with_standard_names(df: DataFrame) -> DataFrame:
    """Rename every column to its standard name."""
    return _rename_columns(
        df, [standardize_column_name(header) for header in df.columns]
    )


def with_report_names(extract_df: DataFrame) -> DataFrame:
    """Rename columns by position if their count matches the report schema, otherwise by header."""
    if len(extract_df.columns) == len(REPORT_COLUMNS):
        return _rename_columns(extract_df, list(REPORT_COLUMNS))
    return with_standard_names(extract_df)


def _rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df if names == df.columns else df.toDF(*names)


def union_extracts(extracts: Sequence[DataFrame]) -> DataFrame:
    """Union extracts by position, keeping duplicates. Names are derived from the first extract."""
    column_counts = [len(df.columns) for df in extracts]
    if len(set(column_counts)) != 1:
        raise ValueError(
            f"Extracts must have the same number of columns, but have {column_counts}."
        )
    return with_report_names(reduce(DataFrame.union, extracts))


def _build_cast_exprs(df: DataFrame, column_types: dict[str, str]) -> dict[str, str]:
    """Map each column to its SQL cast expression. Non-string columns pass through unchanged."""
    return {
        name: (
            TYPE_PARSERS[column_types.get(name, "string")](quoted(name))
            if dtype == "string"
            else quoted(name)
        )
        for name, dtype in df.dtypes
    }


def cast_columns(
    df: DataFrame, column_types: dict[str, str] = CURATED_TYPES
) -> DataFrame:
    """Cast string columns to their target types; empty and unparseable values become null."""
    return df.selectExpr(
        *(
            f"{expr} AS {quoted(name)}"
            for name, expr in _build_cast_exprs(df, column_types).items()
        )
    )


def select_typed_columns(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` cast to their analysis types, parsing each only once even if reused."""
    df = reports.selectExpr(*columns)
    cast_exprs = _build_cast_exprs(df, ANALYSIS_TYPES)
    columns_to_parse = [
        name for name, dtype in df.dtypes if dtype != ANALYSIS_TYPES.get(name, dtype)
    ]
    df = df.select(
        *to_aliased_columns(
            **{c: c if c in columns_to_parse else cast_exprs[c] for c in columns}
        )
    )
    return with_columns_evaluated_once(
        df, **{name: cast_exprs[name] for name in columns_to_parse}
    )
