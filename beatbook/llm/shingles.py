"""Build word shingle sets and count exactly how shingles are shared across documents and shards.

A shingle is represented by a 64-bit hash, and a set by a binary value of its sorted hashes.
Hashes are packed for the shuffle: one row per task and bucket rather than one row per hash.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from beatbook.llm import columnar
from beatbook.llm.stages import repartition_and_group, get_num_partitions

SHINGLES_PER_BUCKET = 1_000_000

_PACKED_SHINGLES_SCHEMA = "bucket bigint, shingles binary, owners binary"


def build_shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets.

    ASCII letters are lowercased. A text with too few words yields one shingle of all its words.
    """
    words = columnar.split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that no window crosses into the next one.
    starts = columnar.lengths_to_offsets(lengths + words_per_shingle)
    padded = np.zeros(starts[-1] + words_per_shingle, dtype=np.uint64)
    word_hashes = columnar.hash_strings(words.vocabulary)
    padded[columnar.concat_ranges(starts[:-1], lengths)] = word_hashes[words.codes]
    factors = (
        columnar.splitmix64(np.arange(1, words_per_shingle + 1, dtype=np.uint64)) | 1
    )
    window_hashes = sum(
        padded[i : i + starts[-1]] * factor for i, factor in enumerate(factors)
    )

    counts = np.maximum(lengths - words_per_shingle + 1, np.minimum(lengths, 1))
    shingles = columnar.splitmix64(
        window_hashes[columnar.concat_ranges(starts[:-1], counts)]
    ).view(np.int64)
    offsets = columnar.lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, offsets
    )
    return np.delete(shingles, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def count_exclusive_shingles(shingle_sets: DataFrame, total_shingles: int) -> DataFrame:
    """Count the ``shingles`` of each ``doc_id`` that occur in no other row, as ``private``."""
    buckets = get_num_partitions(total_shingles, SHINGLES_PER_BUCKET)

    def count_exclusive_in_bucket(packed: pa.Table) -> pa.Table:
        shingles, doc_ids = _unpack_columns(packed, "shingles", "owners")
        doc_ids, counts = np.unique(
            doc_ids[_count_occurrences(shingles) == 1], return_counts=True
        )
        doc_id_hashes = columnar.splitmix64(doc_ids.view(np.uint64)).view(np.int64)
        return _pack_by_bucket(doc_id_hashes % buckets, owners=doc_ids, counts=counts)

    def sum_counts_by_doc(packed: pa.Table) -> pa.Table:
        doc_ids, counts = _unpack_columns(packed, "owners", "counts")
        unique_ids, inverse = np.unique(doc_ids, return_inverse=True)
        return pa.table(
            {
                "doc_id": unique_ids,
                "private": np.bincount(inverse, counts).astype(np.int64),
            }
        )

    postings = shingle_sets.mapInArrow(
        partial(_emit_capped_postings, buckets=buckets), _PACKED_SHINGLES_SCHEMA
    )
    partial_counts = repartition_and_group(postings, buckets, "bucket").applyInArrow(
        count_exclusive_in_bucket, "bucket bigint, owners binary, counts binary"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts_by_doc, "doc_id bigint, private bigint"
    )


def count_shards_per_shingle(shingle_sets: DataFrame, shards: int) -> DataFrame:
    """Find the shingles that occur in multiple shards, given rows of ``shard`` and ``shingles``.

    Each output row packs some of one ``shard``'s shared ``shingles`` with their shard ``counts``.
    """

    def emit_distinct_shingles(shard: pa.Table) -> pa.Table:
        shingles = np.sort(*_unpack_columns(shard, "shingles"))
        shingles = shingles[columnar.run_offsets(shingles)[:-1]]
        shard_ids = np.full(len(shingles), shard["shard"][0].as_py())
        return _pack_by_bucket(shingles % shards, shingles=shingles, owners=shard_ids)

    def find_shared_shingles(packed: pa.Table) -> pa.Table:
        shingles, shard_ids = _unpack_columns(packed, "shingles", "owners")
        counts = _count_occurrences(shingles)
        is_shared = counts > 1
        return _pack_by_bucket(
            shard_ids[is_shared], shingles=shingles[is_shared], counts=counts[is_shared]
        )

    by_shard = shingle_sets.select("shard", "shingles").groupBy("shard")
    by_bucket = by_shard.applyInArrow(
        emit_distinct_shingles, _PACKED_SHINGLES_SCHEMA
    ).groupBy("bucket")
    shard_counts = by_bucket.applyInArrow(
        find_shared_shingles, "bucket bigint, shingles binary, counts binary"
    )
    return shard_counts.withColumnRenamed("bucket", "shard")


def _emit_capped_postings(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit packed (shingle, document) postings, at most two per shingle in each batch.

    Two are enough to show that a shingle is shared, and the cap limits skew from frequent shingles.
    """
    for batch in columnar.slice_batches(batches, "shingles", 8 * SHINGLES_PER_BUCKET):
        shingles, offsets = columnar.from_binary(batch["shingles"], np.int64)
        doc_ids = batch["doc_id"].to_numpy()[
            columnar.offsets_to_parent_indices(offsets)
        ]
        order = np.argsort(shingles)
        sorted_shingles = shingles[order]
        excess_indices = order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]
        shingles = np.delete(shingles, excess_indices)
        doc_ids = np.delete(doc_ids, excess_indices)
        yield from _pack_by_bucket(
            shingles % buckets, shingles=shingles, owners=doc_ids
        ).to_batches()


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the frequency of each element, aligned with ``values``."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = columnar.run_offsets(buckets[order])
    packed = {
        name: columnar.to_binary(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.table({"bucket": buckets[order[offsets[:-1]]], **packed})


def _unpack_columns(packed: pa.Table, *names: str) -> list[np.ndarray]:
    return [columnar.from_binary(packed[name], np.int64)[0] for name in names]
