"""Tests for checkpointing, CSV files, line numbering and incremental merge tables."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from beatbook.sources.batches import MergeTable
from beatbook.sources.curated import write_table
from beatbook.sources.folder import DataFolder
from beatbook.sources.lines import list_files, read_lines
from beatbook.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    truncate_lineage,
    get_checkpoint_dir,
)
from beatbook.streaming.runner import sum_by
from tests.city import BOM
from tests.support import create_df, collect_sorted_rows, settings


def make_stub_session(master: str, conf: dict[str, str]):
    """Return a stub session and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_requires_and_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {CHECKPOINT_DIR_SETTING: "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(make_stub_session("yarn", {})[0])


def test_truncate_lineage_writes_to_files_above_max_rows(spark):
    small_df = truncate_lineage(spark.range(5), max_rows=5)
    large_df = truncate_lineage(spark.range(6), max_rows=5)
    assert (small_df.count(), large_df.count()) == (5, 6)
    assert not small_df.inputFiles() and large_df.inputFiles()


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stations.csv"):
        DataFolder(spark, tmp_path).stations()


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, file_format):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path), file_format)
    assert notes.read_text() == "keep me"


@pytest.mark.parametrize(
    "name", ["thesis.docx", "part-1-notes.txt", "a=b", "year=1/notes.txt"]
)
def test_unrelated_file_in_existing_output_blocks_overwrite(spark, tmp_path, name):
    write_table(spark.range(1), str(tmp_path))
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(2), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep me"


def test_interrupted_write_can_be_retried(spark, tmp_path):
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    (tmp_path / "_temporary" / "0" / "half a file").write_text("")
    assert write_table(spark.range(2), str(tmp_path)).count() == 2


def test_truncate_lineage_evaluates_large_input_once(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    assert (
        truncate_lineage(
            spark.range(100_000).mapInArrow(count_rows, "id bigint")
        ).count()
        == rows_computed.value
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Build random strings from characters that need special handling in CSV.
    rng = random.Random(3)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "0",
        "é",
        "😀",
        BOM,
    ]
    rows = [
        (*("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2)), row_id)
        for row_id in range(3000)
    ]
    rows.append((None, None, -1))
    df = create_df(spark, "a string, b string, id int", rows)
    assert collect_sorted_rows(
        write_table(df, str(tmp_path), "csv")
    ) == collect_sorted_rows(df)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    inbox = tmp_path / "in box"
    (inbox / "east").mkdir(parents=True)
    files = {
        "big 50%+é.csv": [f"line {n}" for n in range(900)],
        "east/[1].csv": ["", "x", ""],
    }
    for name, lines in files.items():
        (inbox / name).write_text("".join(f"{line}\n" for line in lines))
    assert collect_sorted_rows(list_files(spark, str(inbox))) == [
        (name,) for name in files
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_lines = collect_sorted_rows(read_lines(spark, str(inbox), files))
    assert numbered_lines == [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def test_merge_table_ignores_replayed_batches_and_compacts(spark, tmp_path):
    schema = "key string, total bigint"
    table = MergeTable(spark, str(tmp_path), schema, sum_by("key"), max_deltas=2)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 0, 3, 4):
        table.add(
            create_df(spark, schema, [("all", 1), (f"batch {batch_id % 2}", 10)]),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [
        ("all", 5),
        ("batch 0", 30),
        ("batch 1", 20),
    ]
    compacted = [Path(folder).name for folder in table.superseded()]
    assert compacted == ["batch-00000000", "batch-00000001", "batch-00000002"]
    assert not [
        path for path in table.read().inputFiles() for name in compacted if name in path
    ]


def test_merge_table_defers_compacting_large_batch_until_deltas_reach_its_size(
    spark, tmp_path
):
    def open_table() -> MergeTable:
        return MergeTable(
            spark, str(tmp_path), "key bigint, total bigint", sum_by("key"), 2
        )

    def create_batch_df(count: int):
        return spark.range(count).selectExpr("xxhash64(id) AS key", "1L AS total")

    def get_active_batches() -> set[str]:
        return {Path(path).parts[-3] for path in open_table().read().inputFiles()}

    for count in (20_000, *[3] * 7):
        open_table().add(create_batch_df(count))
        assert (
            "batch-00000000" in get_active_batches() and len(get_active_batches()) <= 3
        )
    for count in (20_000, 3, 3):
        open_table().add(create_batch_df(count))
    assert "batch-00000000" not in get_active_batches()
    assert collect_sorted_rows(open_table().read().groupBy("total").count()) == [
        (2, 19_997),
        (11, 3),
    ]
