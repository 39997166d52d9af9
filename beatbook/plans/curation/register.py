"""A sequentially numbered register of all incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from beatbook.functions import to_aliased_columns
from beatbook.functions.parsing import read_clock_time
from beatbook.operators.ordering import with_global_row_number
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import overwrite_table, create_scratch_dir


def number_by_occurrence(incidents: DataFrame) -> DataFrame:
    """Assign global row numbers ordered by occurrence date, time and report number, nulls last."""
    sort_keys = incidents.select(
        *to_aliased_columns(
            occurred_date="date_occ", occurred_time=read_clock_time("time_occ")
        ),
        "dr_no"
    )
    return with_global_row_number(
        sort_keys, [asc_nulls_last(name) for name in sort_keys.columns], "seq_no"
    )


def chronological_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all incidents, numbered by occurrence time, to files whose names sort in that order."""
    incidents = DataFolder(spark, data_dir).incidents("dr_no", "date_occ", "time_occ")
    register = number_by_occurrence(incidents)
    return overwrite_table(register, out_dir or create_scratch_dir(spark, "register"))
