"""Validate reports and quarantine invalid ones, recording every failed rule."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns, quoted
from beatbook.functions.codes import (
    has_descent,
    is_listed_descent,
    has_valid_coordinates,
)
from beatbook.functions.parsing import read_clock_time, read_int
from beatbook.operators.frames import with_columns_evaluated_once
from beatbook.operators.joins import join_lookup
from beatbook.sources.folder import DataFolder
from beatbook.sources.schemas import CURATED_TYPES, TYPE_PARSERS
from beatbook.sources.scratch import overwrite_table, create_scratch_dir

# Columns parsed during validation. Quarantined rows keep the original text in the ``raw`` struct.
PARSED_COLUMNS = ("date_rptd", "date_occ", "vict_age", "lat", "lon")

# The failure condition of each rule, in the order that failures are reported.
VALIDATION_RULES = {
    "bad_report_date": "date_rptd IS NULL",
    "bad_occurrence_date": "date_occ IS NULL",
    "reported_early": "date_rptd < date_occ",
    "bad_time": f"{read_clock_time('time_occ')} IS NULL",
    "unknown_area": "_served IS NULL",
    "bad_age": "raw.vict_age != '' AND (vict_age BETWEEN 0 AND 120) IS NOT TRUE",
    "unknown_descent": f"{has_descent()} AND NOT {is_listed_descent()}",
    "not_located": f"{has_valid_coordinates()} IS NOT TRUE",
}


def with_validation_errors(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Parse raw reports and add ``problems`` (comma-separated failed rules) and ``raw``.

    For valid rows, ``problems`` is empty and ``raw`` is null.
    """
    served_areas = stations.selectExpr("area AS _area", "true AS _served").distinct()
    parse_exprs = {
        name: TYPE_PARSERS[CURATED_TYPES[name]](name) for name in PARSED_COLUMNS
    }
    columns = {name: parse_exprs.get(name, quoted(name)) for name in reports.columns}
    helper_columns = {
        "raw": f"struct({', '.join(PARSED_COLUMNS)})",
        "_area": read_int("area"),
    }
    parsed = join_lookup(
        reports.select(*to_aliased_columns(**columns, **helper_columns)),
        served_areas,
        ["_area"],
        "left",
    )
    failure_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{rule}' END"
        for rule, condition in VALIDATION_RULES.items()
    )
    return with_columns_evaluated_once(
        parsed, problems=f"concat_ws(',', {failure_exprs})"
    ).selectExpr(
        "* EXCEPT (_area, _served, raw)", "IF(problems = '', NULL, raw) AS raw"
    )


def count_failures(quarantined: DataFrame) -> DataFrame:
    """Count the rows that fail each rule, including rules with no failures."""
    count_exprs = {
        rule: f"count_if(find_in_set('{rule}', problems) > 0)"
        for rule in VALIDATION_RULES
    }
    return quarantined.agg(*to_aliased_columns(**count_exprs)).unpivot(
        [], list(VALIDATION_RULES), "rule", "failures"
    )


def validate_incidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every report and return those that fail any rule.

    Writes ``reports/verdict=clean`` and ``reports/verdict=quarantine`` to ``out_dir`` in a single
    pass, followed by ``failures_per_rule``.
    """
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or create_scratch_dir(spark, "validation")
    validated = with_validation_errors(data.extracts(), data.stations())
    validated = validated.selectExpr(
        "*", "IF(problems = '', 'clean', 'quarantine') AS verdict"
    )
    stored = overwrite_table(validated, f"{out_dir}/reports", partition_by=["verdict"])
    quarantined = stored.filter("verdict = 'quarantine'")
    overwrite_table(count_failures(quarantined), f"{out_dir}/failures_per_rule")
    return quarantined.select("source_extract", "dr_no", "problems")
