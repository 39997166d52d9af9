"""Victim age statistics."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.functions.codes import descent_label, has_descent
from beatbook.operators.frames import count_by
from beatbook.sources.folder import DataFolder

MAX_AGE = 120
ADULT_AGE = 18
SENIOR_AGE = 65


def profile_ages(victims: DataFrame) -> DataFrame:
    """Compute age statistics by descent and sex, treating 0 and out-of-range ages as unknown.

    Rows are pre-aggregated by age, so the exact median processes at most 120 values per group.
    """
    valid_age_expr = f"IF(vict_age BETWEEN 1 AND {MAX_AGE}, vict_age, NULL)"
    return (
        count_by(victims, "vict_descent", "vict_sex", age=valid_age_expr)
        .groupBy(*to_aliased_columns(victim_descent=descent_label()), "vict_sex")
        .agg(
            *to_aliased_columns(
                victims="sum(incidents)",
                known_ages="sum(IF(age IS NULL, 0, incidents))",
                minors=f"sum(IF(age < {ADULT_AGE}, incidents, 0))",
                seniors=f"sum(IF(age >= {SENIOR_AGE}, incidents, 0))",
                mean_age="sum(age * incidents) / sum(IF(age IS NULL, NULL, incidents))",
                median_age="percentile(age, 0.5, incidents)",
            )
        )
    )


def victim_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise victim ages by descent and sex, excluding unknown ages from the age statistics."""
    data = DataFolder(spark, data_dir)
    return profile_ages(
        data.incidents("vict_descent", "vict_sex", "vict_age", where=has_descent())
    )
