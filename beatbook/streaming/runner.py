"""Streaming file sources and exactly-once micro-batch sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from beatbook.functions import to_aliased_columns
from beatbook.sources.batches import MergeTable
from beatbook.sources.csv_files import DIALECT
from beatbook.sources.schemas import DETAIL_COLUMNS, to_ddl_schema

REPORT_SCHEMA = to_ddl_schema(
    {"dr_no": "bigint", **dict.fromkeys(DETAIL_COLUMNS, "string")}
)
UPDATE_SCHEMA = (
    "update_id bigint, change_type string, changed_at timestamp, published_at timestamp, "
    f"{REPORT_SCHEMA}"
)
FILES_PER_BATCH = 1000
# Without a watermark, state is unbounded. RocksDB keeps it off-heap, and changelog checkpointing
# persists only each batch's changes. These defaults apply only to keys the session has not set.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def report_stream(
    spark: SparkSession,
    inbox_dir: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream raw reports from files arriving in ``inbox_dir`` (Parquet, or CSV with a header)."""
    if file_format == "csv":
        return _read_file_stream(
            spark, inbox_dir, REPORT_SCHEMA, file_format, files_per_batch
        )
    schema = f"{REPORT_SCHEMA}, area_id string"
    column_exprs = {name: name for name in ("dr_no", *DETAIL_COLUMNS)}
    column_exprs["area"] = "coalesce(area, area_id)"
    return _read_file_stream(
        spark, inbox_dir, schema, file_format, files_per_batch
    ).select(*to_aliased_columns(**column_exprs))


def update_stream(
    spark: SparkSession,
    inbox_dir: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the change feed from files in ``inbox_dir`` (Parquet, or CSV with a header)."""
    return _read_file_stream(
        spark, inbox_dir, UPDATE_SCHEMA, file_format, files_per_batch
    )


def _read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str,
    files_per_batch: int,
) -> DataFrame:
    options = (
        {"header": True, "timeZone": "UTC", **DIALECT} if file_format == "csv" else {}
    )
    return spark.readStream.load(
        folder,
        file_format,
        schema,
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        # By default Spark ignores files more than a week older than the newest one it has seen.
        maxFileAge="36500d",
        **options,
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if its earliest and latest batch timestamps are equal.
    """
    is_new = "min(_batch_time) = max(_batch_time)"
    timestamped_df = stream_df.selectExpr("*", "current_timestamp() AS _batch_time")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(*to_aliased_columns(_new=is_new))
        .filter("_new")
        .drop("_new")
    )


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in df.columns if name not in keys}
        return df.groupBy(*keys).agg(*to_aliased_columns(**sum_exprs))

    return merge


def run_append_stream(
    table_name: str, stream_df: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Run a stream that appends each row to ``table_name`` exactly once, then return the table."""
    spark = stream_df.sparkSession
    table_dir = f"{out_dir}/{table_name}"
    _run_stream(
        spark,
        stream_df.writeStream.format("parquet").option("path", table_dir),
        out_dir,
        every,
    )
    return spark.read.schema(stream_df.schema).parquet(table_dir)


def run_merge_stream(
    table: MergeTable,
    stream_df: DataFrame,
    out_dir: str,
    every: str | None = None,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Run a stream that transforms each micro-batch and merges it into ``table`` exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table:
            # This batch was written before a restart, but Spark must still run it to commit state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(transform_batch(batch_df), batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    _run_stream(stream_df.sparkSession, writer, out_dir, every)


def _run_stream(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str, every: str | None
) -> None:
    """Process all available data and stop, or run indefinitely with trigger interval ``every``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{out_dir}/checkpoint").trigger(
        **trigger
    )
    # A query copies the session config when it starts, so the defaults can be unset right after.
    unset_keys = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_CONFIG[key])
        query = writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
