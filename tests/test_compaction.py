"""Tests that compaction rewrites files without changing rows, even when interrupted."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from beatbook.plans.curation import compaction
from beatbook.plans.curation.compaction import compact_curated_table
from beatbook.sources import files
from beatbook.sources.curated import read_curated, write_by_year
from beatbook.sources.folder import DataFolder
from tests.support import (
    assert_same_rows,
    file_states,
    create_df,
    collect_sorted_rows,
    capture_scan_row_counts,
    capture_shuffle_bytes,
)


@pytest.fixture
def incidents(spark, awkward_dir):
    return DataFolder(spark, awkward_dir).curated()


@pytest.fixture
def table(incidents, tmp_path) -> Path:
    """Write a table with one file in the 2015 partition and several in every other partition."""
    in_2015 = "year(date_rptd) <=> 2015"
    fragmented_df = incidents.filter(f"NOT {in_2015}").repartition(3)
    write_by_year(
        fragmented_df.union(incidents.filter(in_2015).repartition(1)),
        str(tmp_path / "a b"),
    )
    return tmp_path / "a b"


def test_compaction_is_idempotent_and_only_rewrites_fragmented_partitions(
    spark, incidents, table
):
    original_2015_mtimes = file_states(table / "report_year=2015")
    summary_df = compact_curated_table(spark, str(table))
    file_counts = collect_sorted_rows(summary_df, "year", "files_before", "files_after")
    assert {(None, 3, 1), (2015, 1, 1), (2022, 3, 1)} <= set(file_counts)
    assert_same_rows(read_curated(spark, str(table)), incidents)
    assert file_states(table / "report_year=2015") == original_2015_mtimes

    compacted_mtimes = file_states(table)
    compact_curated_table(spark, str(table))
    assert file_states(table) == compacted_mtimes
    assert write_by_year(incidents.limit(1), str(table)).count() == 1


def test_splits_oversized_file(spark, tmp_path):
    df = spark.range(40_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS dr_no", "DATE'2015-03-14' AS date_rptd"
    )
    write_by_year(df, str(tmp_path))
    [partition_stats] = compact_curated_table(
        spark, str(tmp_path), target_bytes=50_000
    ).collect()
    file_sizes = [
        path.stat().st_size for path in tmp_path.glob("report_year=2015/*.parquet")
    ]
    assert (partition_stats.distinct_reports, partition_stats.files_after) == (
        40_000,
        len(file_sizes),
    )
    assert 25_000 <= min(file_sizes) and max(file_sizes) <= 100_000


def test_compacts_small_files_to_target_size_without_shuffling_rows(spark, tmp_path):
    df = spark.range(48_000, numPartitions=24).selectExpr(
        "id % 2 AS dr_no",
        "make_date(2015 + id % 2, 3, 14) AS date_rptd",
        "xxhash64(id) AS note",
    )
    write_by_year(df, str(tmp_path))
    with capture_shuffle_bytes(spark) as shuffle_bytes:
        compact_curated_table(spark, str(tmp_path), target_bytes=60_000).collect()
    assert 0 < max(shuffle_bytes) < 30_000
    file_sizes = [
        path.stat().st_size for path in tmp_path.glob("report_year=*/*.parquet")
    ]
    assert 30_000 <= min(file_sizes) and max(file_sizes) <= 90_000
    assert_same_rows(read_curated(spark, str(tmp_path)), df)


def test_compaction_scans_old_and_new_files_once_each(spark, tmp_path):
    df = spark.range(6_000, numPartitions=3).selectExpr(
        "id AS dr_no", "make_date(2015 + id % 2, 3, 14) AS date_rptd"
    )
    write_by_year(df, str(tmp_path))
    with capture_scan_row_counts(spark) as scan_counts:
        compact_curated_table(spark, str(tmp_path))
    assert sum(scan_counts) // 6_000 == 2


def test_compaction_handles_nulls_duplicates_empty_files_and_missing_columns(
    spark, tmp_path
):
    schema = "dr_no bigint, date_rptd date, note string"
    df = create_df(
        spark, schema, [(None, None, None), (1, None, ""), (1, None, "")]
    ).coalesce(1)
    batches_by_year = {
        "not known": [df, df.drop("note"), df.limit(0)],
        "2015": [df.limit(0)] * 2,
    }
    for year, batches in batches_by_year.items():
        for batch_df in batches:
            batch_df.write.parquet(str(tmp_path / f"report_year={year}"), mode="append")
    assert collect_sorted_rows(compact_curated_table(spark, str(tmp_path))) == [
        (None, 6, 1, None, None, 3, 1)
    ]
    assert len(list(tmp_path.glob("report_year=2015/*.parquet"))) == 1
    actual = collect_sorted_rows(read_curated(spark, str(tmp_path)), "dr_no", "note")
    assert actual == [(None, None)] * 2 + [(1, None)] * 2 + [(1, "")] * 2


@pytest.mark.parametrize("stop_at", ["/old/", "/new/"])
def test_interrupted_file_swap_fails_reads_until_compaction_is_rerun(
    spark, incidents, table, monkeypatch, stop_at
):
    original_move = files.move

    def move_then_interrupt(spark, source, target):
        original_move(spark, source, target)
        if stop_at in source + target:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "move", move_then_interrupt)
        compact_curated_table(spark, str(table))
    with pytest.raises(RuntimeError, match="must be rerun"):
        read_curated(spark, str(table))
    compact_curated_table(spark, str(table))
    assert_same_rows(read_curated(spark, str(table)), incidents)


def test_missing_row_aborts_compaction_and_preserves_original_files(
    spark, table, monkeypatch
):
    original_read_files = compaction._read_files
    original_mtimes = file_states(table)

    def drop_rows_on_rewrite(spark, paths, schema=None):
        df = original_read_files(spark, paths, schema)
        return df.filter("dr_no != 1") if schema else df

    monkeypatch.setattr(compaction, "_read_files", drop_rows_on_rewrite)
    with pytest.raises(RuntimeError, match="do not hold the rows"):
        compact_curated_table(spark, str(table))
    assert original_mtimes.items() <= file_states(table).items()


@pytest.mark.parametrize("target_bytes", [compaction.TARGET_BYTES, 2_000])
def test_corrupt_value_aborts_compaction_and_preserves_original_files(
    spark, tmp_path, monkeypatch, target_bytes
):
    df = spark.range(4_000, numPartitions=2).selectExpr(
        "id AS dr_no", "DATE'2015-03-14' AS date_rptd"
    )
    write_by_year(df, str(tmp_path))
    original_write = DataFrameWriter.parquet
    original_mtimes = file_states(tmp_path)

    def write_corrupt_value(writer, path):
        original_write(writer._df.replace(1, 2).write, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_corrupt_value)
    with pytest.raises(RuntimeError, match="do not hold the rows"):
        compact_curated_table(spark, str(tmp_path), target_bytes)
    assert original_mtimes.items() <= file_states(tmp_path).items()
