"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from beatbook.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SMALL_TABLE_ROWS = 10_000
SMALL_TABLE_BYTES = 2**18


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    Configure it with ``spark.checkpoint.dir``. Only local sessions fall back to a temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = files.make_temporary_folder(
            spark, tempfile.gettempdir(), "beatbook"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that lasts for the application's lifetime."""
    return files.make_temporary_folder(
        spark, get_checkpoint_dir(spark), f"beatbook-{label}"
    )


def temporary_scratch_dir(
    spark: SparkSession, label: str
) -> AbstractContextManager[str]:
    """Create an empty directory on shared storage that is deleted when the ``with`` block exits."""
    return files.temporary_folder(spark, get_checkpoint_dir(spark), f"beatbook-{label}")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` for reuse, preserving its partitioning and ordering."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, giving later joins accurate size statistics."""
    return overwrite_table(df, create_scratch_dir(df.sparkSession, "table") + "/rows")


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame over the written files."""
    files.require_safe_to_overwrite(df.sparkSession, path)
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    return arrow_table if arrow_table.num_rows <= max_rows else None


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without triggering a job.

    The estimate ignores filters and aggregations, so it is often far too high.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def truncate_lineage(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Truncate lineage between iterations: collect ``df`` if small, otherwise materialize it.

    A potentially large DataFrame is materialized before counting, so it is computed only once.
    """
    materialized_df = (
        materialize(df) if estimate_size_bytes(df) > SMALL_TABLE_BYTES else None
    )
    arrow_table = collect_if_small(materialized_df or df, max_rows)
    if arrow_table is None:
        return materialized_df or materialize(df)
    return df.sparkSession.createDataFrame(arrow_table)
