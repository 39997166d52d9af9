"""Compact the small files of a curated Parquet table partitioned by year.

New files are written and validated in a staging directory inside the table, then swapped with the
old ones. A marker file exists during the swap: readers reject the table while it is present, and
the next run completes an interrupted swap. Nothing is deleted. Old files are moved under
``_compaction``, where a retention job may remove them. Only one job may write to a table at a time.
"""

import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from beatbook.functions import to_aliased_columns, quoted
from beatbook.operators.frames import run_concurrently
from beatbook.sources import files
from beatbook.sources.curated import (
    COMPACTION_FOLDER,
    SWAP_MARKER,
    YEAR_PARTITION_COLUMN,
)

TARGET_BYTES = 128 * 2**20
MAX_PASSES = 8

_DATA_FILE_GLOB = f"{YEAR_PARTITION_COLUMN}=*/*.parquet"
_FILE_YEAR_EXPR = (
    f"regexp_extract(_metadata.file_path, '.*/{YEAR_PARTITION_COLUMN}=([^/]*)/')"
)


def compact_curated_table(
    spark: SparkSession, curated_dir: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact each year partition, and return partition statistics read back from the table.

    Afterwards each partition has at most one file below half of ``target_bytes``, and none above
    twice ``target_bytes``. Files already within that range are not rewritten.
    """
    pending_markers = files.get_file_sizes(
        spark, curated_dir, f"{COMPACTION_FOLDER}/*/{SWAP_MARKER}"
    )
    for marker in pending_markers:
        _swap_files(spark, curated_dir, f"{curated_dir}/{marker.rpartition('/')[0]}")

    before = sizes_by_year = _list_file_sizes_by_year(spark, curated_dir)
    # Merged files compress better than their inputs, so a pass may still produce small files.
    for _ in range(MAX_PASSES):
        files_to_rewrite = {
            year: _select_files_to_rewrite(sizes, target_bytes)
            for year, sizes in sizes_by_year.items()
        }
        if not any(files_to_rewrite.values()):
            return _summarize_compaction(spark, curated_dir, before, sizes_by_year)
        work_dir = f"{curated_dir}/{COMPACTION_FOLDER}/{uuid.uuid4().hex}"
        _stage_compacted_files(
            spark, curated_dir, work_dir, files_to_rewrite, target_bytes
        )
        _swap_files(spark, curated_dir, work_dir)
        sizes_by_year = _list_file_sizes_by_year(spark, curated_dir)
    raise RuntimeError(
        f"{MAX_PASSES} passes did not give files of about {target_bytes} bytes."
    )


def _list_file_sizes_by_year(
    spark: SparkSession, curated_dir: str
) -> dict[str, dict[str, int]]:
    sizes_by_year = defaultdict(dict)
    for name, size in files.get_file_sizes(spark, curated_dir, _DATA_FILE_GLOB).items():
        sizes_by_year[name.partition("/")[0].partition("=")[2]][name] = size
    return sizes_by_year


def _select_files_to_rewrite(
    sizes: Mapping[str, int], target_bytes: int
) -> dict[str, int]:
    """Return a partition's oversized files, plus its small files if there is more than one."""
    small = {name: size for name, size in sizes.items() if 2 * size < target_bytes}
    large = {name: size for name, size in sizes.items() if size > 2 * target_bytes}
    return small | large if len(small) > 1 else large


def _bin_pack_files(
    sizes: Mapping[str, int], target_bytes: int
) -> list[dict[str, int]]:
    """Pack small files into even bins of about ``target_bytes``; each oversized file gets its own."""
    small = {name: size for name, size in sorted(sizes.items()) if size < target_bytes}
    total_bytes = sum(small.values())
    offset = 0
    bins = defaultdict(dict)
    num_bins = max(1, round(total_bytes / target_bytes))
    for name, size in small.items():
        bins[(offset + size // 2) * num_bins // (total_bytes + 1)][name] = size
        offset += size
    return [
        *bins.values(),
        *({name: sizes[name]} for name in sizes if name not in small),
    ]


def _stage_compacted_files(
    spark: SparkSession,
    curated_dir: str,
    work_dir: str,
    misfits: Mapping[str, Mapping[str, int]],
    target_bytes: int,
) -> None:
    """Write and validate the new files, record the old ones, and only then create the swap marker."""
    names = [name for sizes in misfits.values() for name in sizes]
    source_df = _read_files(spark, [f"{curated_dir}/{name}" for name in names])
    schema = source_df.drop(YEAR_PARTITION_COLUMN, "_place").schema
    rewrite = partial(_rewrite_file_group, spark, curated_dir, schema, target_bytes)
    writes = {
        (year, part): partial(
            rewrite,
            file_group,
            f"{work_dir}/new/{YEAR_PARTITION_COLUMN}={year}/part={part}",
        )
        for year, sizes in misfits.items()
        for part, file_group in enumerate(_bin_pack_files(sizes, target_bytes))
    }
    source_stats = run_concurrently(
        spark, *writes.values(), at_once=2 * spark.sparkContext.defaultParallelism
    )
    row_counts, checksums = Counter(), Counter()
    for (year, _), (count, checksum) in zip(writes, source_stats):
        row_counts[year] += count
        checksums[year] += checksum

    staged_df = _read_files(spark, [f"{work_dir}/new"], schema)
    if _compute_checksums_by_year(staged_df) != {
        (year, count, checksums[year]) for year, count in row_counts.items() if count
    }:
        raise RuntimeError(
            f"The files in {work_dir} do not hold the rows of the old ones."
        )
    spark.createDataFrame(pa.table({"name": names})).write.parquet(
        f"{work_dir}/replaced"
    )
    files.touch(spark, f"{work_dir}/{SWAP_MARKER}")


def _rewrite_file_group(
    spark: SparkSession,
    curated_dir: str,
    schema: StructType,
    target_bytes: int,
    bundle: Mapping[str, int],
    path: str,
) -> tuple[int, int]:
    """Rewrite a group of files, and return the row count and checksum of the source files.

    Small files are coalesced in a single task; only oversized files are shuffled. The row count
    comes from the Parquet footers, so validation also detects rows dropped during the read.
    """
    paths = [f"{curated_dir}/{name}" for name in bundle]
    df = _read_files(spark, paths, schema)
    if max(bundle.values()) < target_bytes:
        observation = Observation()
        coalesced = df.drop(YEAR_PARTITION_COLUMN, "_place").coalesce(1)
        coalesced.observe(observation, _checksum(df)).write.parquet(path)
        checksum = observation.get["checksum"]
    else:
        num_partitions = round(sum(bundle.values()) / target_bytes)
        # Hashing the row index spreads out duplicate rows and is deterministic across task retries.
        partition_id = expr(f"int(pmod(xxhash64(_place), {num_partitions}))")
        repartitioned = df.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("_place")
        repartitioned.drop(YEAR_PARTITION_COLUMN, "_place").write.parquet(path)
        # An Observation before the shuffle would double-count the rows of a retried task.
        checksum = df.agg(_checksum(df)).first().checksum
    return sum(
        files.get_parquet_row_count(spark, source_path) for source_path in paths
    ), int(checksum or 0)


def _read_files(spark: SparkSession, paths: Sequence[str], schema=None) -> DataFrame:
    reader = spark.read.options(recursiveFileLookup=True, mergeSchema=True)
    df = reader.load(list(map(files.literal, paths)), "parquet", schema)
    return df.select(
        "*",
        *to_aliased_columns(
            **{YEAR_PARTITION_COLUMN: _FILE_YEAR_EXPR}, _place="_metadata.row_index"
        ),
    )


def _checksum(df: DataFrame) -> Column:
    """Return an aggregate that sums row hashes, distinguishing null from any other value."""
    columns = map(quoted, df.drop(YEAR_PARTITION_COLUMN, "_place").columns)
    hash_args = ", ".join(f"{name}, isnull({name})" for name in columns)
    return expr(f"sum(xxhash64({hash_args})::decimal(20, 0))").alias("checksum")


def _compute_checksums_by_year(df: DataFrame) -> set[tuple]:
    """Return the row count and checksum for each year."""
    yearly_stats = (
        df.groupBy(YEAR_PARTITION_COLUMN).agg(F.count("*"), _checksum(df)).collect()
    )
    return {
        (unquote(year), count, int(checksum)) for year, count, checksum in yearly_stats
    }


def _swap_files(spark: SparkSession, curated_dir: str, work_dir: str) -> None:
    """Replace the old files with the staged ones, skipping moves that have already completed."""
    for (name,) in (
        spark.read.schema("name string").parquet(f"{work_dir}/replaced").collect()
    ):
        if files.exists(spark, f"{curated_dir}/{name}"):
            files.move(spark, f"{curated_dir}/{name}", f"{work_dir}/old/{name}")
    for name in files.get_file_sizes(spark, f"{work_dir}/new", "*/*/*.parquet"):
        partition_dir, part, file_name = name.split("/")
        unique_name = file_name.replace(".", f"-{part.partition('=')[2]}.", 1)
        files.move(
            spark,
            f"{work_dir}/new/{name}",
            f"{curated_dir}/{partition_dir}/{unique_name}",
        )
    files.move(spark, f"{work_dir}/{SWAP_MARKER}", f"{work_dir}/_SUCCESS")


def _summarize_compaction(
    spark: SparkSession,
    curated_dir: str,
    before: Mapping[str, Collection[str]],
    after: Mapping[str, Collection[str]],
) -> DataFrame:
    file_counts = [
        (year, len(before[year]), len(after.get(year, ()))) for year in before
    ]
    schema = f"{YEAR_PARTITION_COLUMN} string, files_before bigint, files_after bigint"
    reader = spark.read.schema(
        f"dr_no bigint, date_rptd date, {YEAR_PARTITION_COLUMN} string"
    )
    metric_exprs = {
        "row_count": "count(*)",
        "distinct_reports": "count(DISTINCT dr_no)",
        "first_date": "min(date_rptd)",
        "last_date": "max(date_rptd)",
    }
    return (
        reader.parquet(curated_dir)
        .groupBy(YEAR_PARTITION_COLUMN)
        .agg(*to_aliased_columns(**metric_exprs))
        .join(
            broadcast(spark.createDataFrame(file_counts, schema)), YEAR_PARTITION_COLUMN
        )
        .selectExpr(
            f"try_cast({YEAR_PARTITION_COLUMN} AS int) AS year",
            f"* EXCEPT ({YEAR_PARTITION_COLUMN})",
        )
    )
