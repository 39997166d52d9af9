"""Build a k-anonymous public release of the incident data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.operators.frames import count_by, union_by_name
from beatbook.operators.joins import join_lookup
from beatbook.operators.ranking import top_n_per_group
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import materialize, overwrite_table, create_scratch_dir

QUASI_IDENTIFIERS = {
    "year": "year(date_occ)",
    "month": "month(date_occ)",
    "area": "area",
    "rpt_dist_no": "rpt_dist_no",
    "age_band": "IF(vict_age BETWEEN 1 AND 120, vict_age - vict_age % 10, NULL)",
    "vict_sex": "vict_sex",
    "vict_descent": "vict_descent",
}
# The quasi-identifiers that are set to null at each suppression level.
SUPPRESSION_LEVELS = (
    (),
    ("rpt_dist_no",),
    ("rpt_dist_no", "month"),
    ("rpt_dist_no", "month", "area"),
    ("rpt_dist_no", "month", "area", "age_band", "vict_sex", "vict_descent"),
)

_COLUMNS = (
    "dr_no",
    "date_occ",
    "area",
    "rpt_dist_no",
    "vict_age",
    "vict_sex",
    "vict_descent",
)


def anonymise(incidents: DataFrame, k: int = 5) -> DataFrame:
    """Return each row's suppression ``level``, quasi-identifiers at that level and offence code.

    At each level, unreleased rows are grouped by the remaining quasi-identifiers, and groups with
    at least ``k`` distinct report numbers are released. A null level marks a row to withhold.
    Rows with identical quasi-identifiers always get the same level, and ``k`` of their report
    numbers are enough to determine it, so the full dataset is joined only once.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    identifier_fields = ", ".join(
        f"{sql} AS {name}" for name, sql in QUASI_IDENTIFIERS.items()
    )
    rows = materialize(
        incidents.selectExpr(
            f"struct({identifier_fields}) AS traits", "dr_no", "crm_cd"
        )
    )
    pending = top_n_per_group(
        rows.drop("crm_cd").distinct(), ["traits"], "dr_no NULLS LAST", k
    )

    level_assignments = []
    for level, suppressed_columns in enumerate(SUPPRESSION_LEVELS):
        masked = materialize(
            pending.select(
                "traits",
                "dr_no",
                *to_aliased_columns(shown=_suppress_identifiers(suppressed_columns)),
            )
        )
        group_sizes = masked.groupBy("shown").agg(
            *to_aliased_columns(reports="count(DISTINCT dr_no)")
        )
        eligible_groups = materialize(
            group_sizes.filter(f"reports >= {k:d}").select("shown")
        )
        released = join_lookup(masked, eligible_groups, ["shown"], "left_semi")
        level_assignments.append(
            released.selectExpr("traits", f"{level} AS level", "shown")
        )
        pending = join_lookup(masked, eligible_groups, ["shown"], "left_anti")
    anonymised = join_lookup(
        rows,
        materialize(union_by_name(level_assignments).distinct()),
        ["traits"],
        "left",
    )
    return anonymised.select("level", "shown.*", "crm_cd")


def _suppress_identifiers(columns: Sequence[str]) -> str:
    fields = (
        f"IF({name in columns}, NULL, traits.{name}) AS {name}"
        for name in QUASI_IDENTIFIERS
    )
    return f"struct({', '.join(fields)})"


def release_anonymised_incidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Write a public release, suppressing quasi-identifiers until ``k`` reports share the rest.

    Two tables are written to ``out_dir``: ``incidents``, without report numbers, addresses or
    coordinates, and ``summary``, the row count per level, with withheld rows under a null level.
    """
    out_dir = out_dir or create_scratch_dir(spark, "release")
    anonymised = materialize(
        anonymise(DataFolder(spark, data_dir).incidents(*_COLUMNS, "crm_cd"), k)
    )
    overwrite_table(count_by(anonymised, "level"), f"{out_dir}/summary")
    # Sort the rows, because their original order would leak when each was reported. The source
    # partition ID is only a tiebreaker that spreads identical rows across tasks to reduce skew.
    released = anonymised.filter("level IS NOT NULL").selectExpr(
        "*", "spark_partition_id() AS origin"
    )
    return overwrite_table(
        released.orderBy(*released.columns).drop("origin"), f"{out_dir}/incidents"
    )
