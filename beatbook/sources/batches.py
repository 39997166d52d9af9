"""Append-only Parquet batch storage in which only committed batches are visible.

Each folder supports one writer at a time. Committed data is never deleted, so concurrent reads
are safe.
"""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook.sources import files

_COMMIT_MARKER_PATTERN = re.compile(r"batch-(\d+)/_COMMITTED_(\w+)$")
_SNAPSHOT_TAG = "whole"
_AFTER_PREFIX = "after_"


class BatchStore:
    """Named tables in numbered batch folders, each committed by a marker file written last."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._labels: dict[int, str] = {}

    def committed(self) -> Mapping[int, str]:
        """Return the commit label of each committed batch, in ascending batch order.

        The full folder listing is cached. Later calls only probe for the next batch number.
        """
        self._labels = self._labels or self._markers("batch-*")
        while self._labels and (
            new_labels := self._markers(
                _batch_folder_name(next(reversed(self._labels)) + 1)
            )
        ):
            self._labels |= new_labels
        return self._labels

    def next_batch(self) -> int:
        """Return the batch number following the last committed batch."""
        return next(reversed(self.committed()), -1) + 1

    def location(self, batch: int) -> str:
        """Return the path of a batch folder."""
        return f"{self.path}/{_batch_folder_name(batch)}"

    def size(self, batch: int) -> int:
        """Return the size of a batch in bytes."""
        return files.get_path_signature(self.spark, self.location(batch))[0]

    def write(self, batch: int, table_name: str, df: DataFrame) -> DataFrame:
        """Write a table to an uncommitted batch, overwriting any earlier attempt, and read it back."""
        df.write.parquet(f"{self.location(batch)}/{table_name}", mode="overwrite")
        return self.read(table_name, df.schema, [batch])

    def commit(self, batch: int, label: str = "done") -> None:
        """Write the commit marker that makes a batch visible to readers."""
        files.touch(self.spark, f"{self.location(batch)}/_COMMITTED_{label}")
        self._labels = {**self.committed(), batch: label}

    def read(
        self,
        table_name: str,
        schema: StructType | str,
        batches: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read a table from the given batches, defaulting to all committed batches."""
        batches = self.committed() if batches is None else batches
        paths = [f"{self.location(batch)}/{table_name}" for batch in batches]
        return self.spark.read.schema(schema).parquet(*paths)

    def _markers(self, batch_pattern: str) -> dict[int, str]:
        markers = files.glob_paths(
            self.spark, self.path, f"{batch_pattern}/_COMMITTED_*"
        )
        commits = (_COMMIT_MARKER_PATTERN.search(marker).groups() for marker in markers)
        return dict(sorted((int(batch), label) for batch, label in commits))


def _batch_folder_name(batch: int) -> str:
    return f"batch-{batch:08d}"


class MergeTable:
    """A merge-on-read table that appends each batch as a delta instead of rewriting existing data.

    ``merge`` reduces rows to the table's state, such as the latest row or the sum per key, and must
    give the same result when applied incrementally. A read opens at most ``max_deltas`` batches
    besides the base batch. To enforce this limit, recent batches are compacted into the new one,
    stopping at a batch more than twice their combined size. A large batch is therefore not
    rewritten until half as much data has arrived after it, which keeps write amplification
    logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        max_deltas: int = 16,
    ):
        self.folder = BatchStore(spark, path)
        self.schema = schema
        self.merge = merge
        self.max_deltas = max_deltas

    def __contains__(self, batch: int) -> bool:
        return batch < self.folder.next_batch()

    def add(self, df: DataFrame, batch: int | None = None) -> None:
        """Merge ``df`` into the table. Replaying a committed batch number is a no-op."""
        next_batch = self.folder.next_batch()
        batch = next_batch if batch is None else batch
        if batch < next_batch:
            return
        live_batches = self._live_batches()
        batches_to_compact = (
            self._worth_absorbing(live_batches)
            if len(live_batches) > self.max_deltas
            else []
        )
        if batches_to_compact:
            existing_df = self.folder.read("rows", self.schema, batches_to_compact)
            df = existing_df.unionByName(df, allowMissingColumns=True)
        self.folder.write(batch, "rows", self.merge(df))
        retained_batches = live_batches[: len(live_batches) - len(batches_to_compact)]
        self.folder.commit(
            batch,
            (
                f"{_AFTER_PREFIX}{retained_batches[-1]}"
                if retained_batches
                else _SNAPSHOT_TAG
            ),
        )

    def read(self) -> DataFrame:
        """Return the current merged state of the table."""
        live_batches = self._live_batches()
        df = self.folder.read("rows", self.schema, live_batches)
        return self.merge(df) if len(live_batches) > 1 else df

    def read_unmerged(self) -> DataFrame:
        """Return the stored rows without applying ``merge``, so callers can filter by key first."""
        return self.folder.read("rows", self.schema, self._live_batches())

    def superseded(self) -> list[str]:
        """Return the batch folders superseded by compaction, which a retention job may delete."""
        live_batches = self._live_batches()
        return [
            self.folder.location(batch)
            for batch in self.folder.committed()
            if batch not in live_batches
        ]

    def _worth_absorbing(self, live_batches: list[int]) -> list[int]:
        batches_to_compact, total_bytes = [], 0
        for batch in reversed(live_batches):
            batch_bytes = self.folder.size(batch)
            if (
                batch_bytes > 2 * total_bytes
                and len(live_batches) - len(batches_to_compact) <= self.max_deltas
            ):
                break
            batches_to_compact.append(batch)
            total_bytes += batch_bytes
        return batches_to_compact

    def _live_batches(self) -> list[int]:
        """Replay the commit labels to find the batches that have not been superseded.

        A label either names the last earlier batch to retain or marks a full snapshot.
        """
        live_batches = []
        for batch, label in self.folder.committed().items():
            if label == _SNAPSHOT_TAG:
                live_batches = []
            elif label.startswith(_AFTER_PREFIX):
                live_batches = live_batches[
                    : live_batches.index(int(label.removeprefix(_AFTER_PREFIX))) + 1
                ]
            live_batches.append(batch)
        return live_batches
