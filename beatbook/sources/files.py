"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Entries left by a completed or interrupted table or model write, and subfolders that may hold them.
_OUTPUT_ENTRY_GLOB = (
    "{_SUCCESS,_FINISHED_*,_temporary,_compaction,.*.crc,"
    "part-[0-9]*-????????-????-????-????-????????????*}"
)
_OUTPUT_SUBFOLDER_GLOB = "{*=*,metadata,stages,data,[0-9]*_*_????????????}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.create(hadoop_path, True).close()


def literal(path: str) -> str:
    """Escape the glob characters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{literal(folder)}/{pattern}"
    )
    return (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than job output, at any depth."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter

    def contains_only_job_output(status) -> bool:
        if not status.isDirectory():
            return False
        all_entries, output_entries, subfolders = (
            file_system.listStatus(status.getPath(), glob_filter(pattern))
            for pattern in ("*", _OUTPUT_ENTRY_GLOB, _OUTPUT_SUBFOLDER_GLOB)
        )
        all_entries_match = len(all_entries) == len(output_entries) + len(subfolders)
        return all_entries_match and all(map(contains_only_job_output, subfolders))

    if file_system.exists(hadoop_path) and not contains_only_job_output(
        file_system.getFileStatus(hadoop_path)
    ):
        raise FileExistsError(
            f"{path} holds something that is not the output of a job."
        )


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching a glob, keyed by path relative to ``folder``."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{literal(folder)}/{pattern}"
    )
    prefix_length = len(qualify_path(spark, folder)) + 1
    statuses = file_system.globStatus(hadoop_path) or []
    return {
        status.getPath().toString()[prefix_length:]: status.getLen()
        for status in statuses
    }


def get_parquet_row_count(spark: SparkSession, path: str) -> int:
    """Return the row count from a Parquet file's footer without scanning the data."""
    parquet = spark._jvm.org.apache.parquet
    hadoop_conf = spark._jsc.hadoopConfiguration()
    input_file = parquet.hadoop.util.HadoopInputFile.fromPath(
        _get_filesystem_and_path(spark, path)[1], hadoop_conf
    )
    options = parquet.HadoopReadOptions.builder(hadoop_conf).build()
    with closing(parquet.hadoop.ParquetFileReader.open(input_file, options)) as reader:
        return reader.getRecordCount()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system. ``target`` must not already exist."""
    (file_system, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} could not be moved to {target}.")


def get_path_signature(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return the size in bytes, file count and modification time of a file or folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    modification_time = file_system.getFileStatus(hadoop_path).getModificationTime()
    return summary.getLength(), summary.getFileCount(), modification_time


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` that is deleted when the context exits."""
    path = make_temporary_folder(spark, parent, label)
    try:
        yield path
    finally:
        file_system, hadoop_path = _get_filesystem_and_path(spark, path)
        file_system.delete(hadoop_path, True)
