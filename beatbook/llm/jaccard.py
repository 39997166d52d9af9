"""An exact Jaccard self-join on word shingles, using T-occurrence search in sharded indexes.

1. Deduplicate documents with identical shingle sets to one representative.
2. Prune representatives that provably share too few shingles with any other document.
3. Partition the rest into shards of bounded size, co-locating similar documents.
4. Probe each document's own shard and the earlier shards that could contain a match. Matching
   documents share one of their rarest shingles (prefix filtering; Bayardo, Ma and Srikant, 2007),
   so no link is missed.
5. Count all links that a search finds, but emit only those that merge two clusters.

No step collects all documents that contain a shingle, or all members of a cluster, in one task,
and none enumerates the pairs in a cluster.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beatbook.functions import to_aliased_columns
from beatbook.llm import columnar
from beatbook.llm.divide_skip import InvertedIndex
from beatbook.llm.shingles import (
    count_exclusive_shingles,
    count_shards_per_shingle,
    build_shingle_sets,
)
from beatbook.llm.stages import (
    MaterializeFunction,
    column,
    repartition_and_group,
    join_decisions,
    select_keyed_texts,
    workspace,
)
from beatbook.operators.components import connected_components, relabel
from beatbook.operators.joins import join_lookup
from beatbook.operators.ordering import with_window_columns
from beatbook.sources.scratch import materialize

SHINGLES_PER_SHARD = 500_000

# Takes (shard, target, doc_ids) rows and whether to also search within each shard; returns matches.
SearchFunction = Callable[[DataFrame, bool], DataFrame]

# Per-document overhead added to the shingle count, so shards of tiny documents are bounded too.
_DOCUMENT_WEIGHT = 50
_NUM_ANCHORS = 8
# Matching documents must have one in this many of their common shingles in their prefixes.
_EVIDENCE_RATIO = 6
_SIGNATURE_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_shingles bigint, fingerprint binary, "
    "anchors array<bigint>, shingles binary, most_private bigint"
)


@dataclass(frozen=True)
class JaccardSimilarity:
    """The match criterion: documents link if their shingle sets meet a Jaccard threshold."""

    words_per_shingle: int
    threshold: Fraction

    def __post_init__(self):
        if self.words_per_shingle < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def links(
        self, overlaps: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with these sizes and overlaps meet the threshold."""
        return overlaps >= self.least_overlap(size + other_sizes - overlaps)


def cluster_near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int = SHINGLES_PER_SHARD,
    count_links: bool = True,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than a
    shingle has one shingle. Two documents link if their exact similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts direct
    matches. If ``count_links`` is false, that column is omitted, and the cost of a large cluster of
    near duplicates is linear in its size rather than quadratic.

    A text that is null or has no words matches nothing. Rows with a null id are dropped. Rows are
    deduplicated by id, keeping the text with the smallest hash. Other columns are ignored, and
    empty input returns no rows.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    clusters = _similarity_self_join(
        texts, words_per_shingle, threshold, shard_size, count_links
    )
    return clusters.drop("text_hash", "n_rows")


def drop_near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int = SHINGLES_PER_SHARD,
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` cluster, unchanged.

    Documents without words form singleton clusters and are kept, as are rows with a null id.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    clusters = _similarity_self_join(
        texts, words_per_shingle, threshold, shard_size, count_links=False
    )
    canonical = clusters.filter("doc_id = component_id")

    def filter_docs(selected: DataFrame) -> DataFrame:
        keys = materialize(selected.select("doc_id", "text_hash"))
        return join_decisions(docs, keys, "left_semi", id_column, text_column)

    null_id_docs = docs.filter(column(id_column, "bigint").isNull())
    retained = filter_docs(canonical.filter("n_rows = 1")).union(null_id_docs)
    return retained.union(
        filter_docs(canonical.filter("n_rows > 1")).dropDuplicates([id_column])
    )


def _similarity_self_join(
    texts: DataFrame,
    words_per_shingle: int,
    threshold: float,
    shard_size: int,
    count_links: bool,
) -> DataFrame:
    similarity = JaccardSimilarity(
        words_per_shingle, Fraction(threshold).limit_denominator(10**6)
    )
    texts = texts.filter("doc_id IS NOT NULL")
    with workspace(texts.sparkSession) as store:
        compute_signatures = partial(_compute_signatures, similarity=similarity)
        signatures = store(texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA))
        documents = store(_summarize_documents(signatures))
        representatives = store(_select_representatives(documents))
        assignments = store(_assign_shards(representatives, shard_size))
        shards = (assignments.agg(F.max("shard")).first()[0] or 0) + 1
        sets = store(_build_full_shingle_sets(texts, assignments, similarity))
        rarest = store(
            _build_prefix_index(
                sets, store(count_shards_per_shingle(sets, shards)), similarity
            )
        )

        def search(meetings: DataFrame, include_local: bool) -> DataFrame:
            plan = _assign_search_batches(
                assignments, store(_visits(meetings)), shard_size, include_local
            )
            search_batches = sets.drop("shard").join(
                plan.hint("shuffle_hash"), "doc_id"
            )
            return store(_search_batches(search_batches, shards, similarity))

        matches = (
            _find_all_links(rarest, search)
            if count_links
            else _find_spanning_links(rarest, search, store)
        )
        clusters = store(_label_groups(representatives, matches))
        labelled = join_lookup(
            documents.drop("anchors"), clusters, ["fingerprint"], "left"
        )
        output_cols = to_aliased_columns(component_id="coalesce(leader, doc_id)")
        output_cols += (
            to_aliased_columns(n_links="coalesce(links, 0)") if count_links else []
        )
        return materialize(
            labelled.select("doc_id", "text_hash", "n_rows", "n_shingles", *output_cols)
        )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    """Compute each set's size, fingerprint, prefix, and limit on exclusive prefix shingles.

    A match lacks at most ``size - least_overlap`` of a set's shingles. If both prefixes are ``e``
    shingles longer than that, the first ``e`` common shingles appear in both prefixes.
    """

    def min_prefix_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-similarity.least_overlap(sizes) // _EVIDENCE_RATIO)

    for batch in columnar.slice_batches(batches):
        shingles, offsets = build_shingle_sets(
            batch["text"], similarity.words_per_shingle
        )
        sizes, starts = np.diff(offsets), offsets[:-1]
        min_match_sizes = similarity.least_overlap(sizes)
        prefix_sizes = sizes - min_match_sizes + min_prefix_overlap(sizes)
        n_anchors = np.minimum(sizes, _NUM_ANCHORS)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sizes,
                "fingerprint": fingerprints,
                "anchors": pa.ListArray.from_arrays(
                    columnar.lengths_to_offsets(n_anchors),
                    shingles[columnar.concat_ranges(starts, n_anchors)],
                ),
                "shingles": columnar.to_binary(
                    shingles[columnar.concat_ranges(starts, prefix_sizes)],
                    columnar.lengths_to_offsets(prefix_sizes),
                ),
                "most_private": prefix_sizes - min_prefix_overlap(min_match_sizes),
            }
        )


def _summarize_documents(signatures: DataFrame) -> DataFrame:
    """Return one narrow row per id, with ``may_link`` set if the document could have a match."""
    prefixes = signatures.select("doc_id", "shingles")
    exclusive_counts = count_exclusive_shingles(
        prefixes, prefixes.selectExpr("sum(length(shingles)) DIV 8").first()[0]
    )
    first_row = "min(struct(text_hash, n_shingles, fingerprint, anchors, most_private))"
    documents = signatures.groupBy("doc_id").agg(
        *to_aliased_columns(outline=first_row, n_rows="count(*)")
    )
    # Exclusive shingles are counted per id, so the count cannot be used to prune duplicate ids.
    within_limit = "n_rows > 1 OR coalesce(private, 0) <= outline.most_private"
    return documents.join(exclusive_counts, "doc_id", "left").selectExpr(
        "doc_id",
        "outline.*",
        "n_rows",
        f"outline.n_shingles > 0 AND ({within_limit}) AS may_link",
    )


def _select_representatives(documents: DataFrame) -> DataFrame:
    first_row = "min(struct(doc_id, text_hash, n_shingles, anchors))"
    by_fingerprint = documents.filter("may_link").groupBy("fingerprint")
    deduplicated = by_fingerprint.agg(
        *to_aliased_columns(first=first_row, copies="count(*)")
    )
    return deduplicated.select("fingerprint", "copies", "first.*")


def _assign_shards(representatives: DataFrame, shard_size: int) -> DataFrame:
    """Sort documents by their most frequent anchors and range-partition them into shards.

    Anchors are a set's smallest hashes, which near duplicates mostly share. Large clusters sort
    first, so an outlying member probes its cluster's shards rather than the reverse. The order
    affects only performance.
    """
    anchors = representatives.selectExpr("doc_id", "explode(anchors) AS anchor")
    anchor_counts = anchors.groupBy("anchor").agg(
        *to_aliased_columns(holders="count(*)")
    )
    sort_keys = (
        join_lookup(anchors, anchor_counts, ["anchor"])
        .groupBy("doc_id")
        .agg(
            *to_aliased_columns(
                address="sort_array(collect_list(array(-holders, anchor)))"
            )
        )
    )
    keyed = representatives.drop("anchors", "fingerprint").join(sort_keys, "doc_id")
    weighted = keyed.select(
        "*", *to_aliased_columns(weight=f"n_shingles + {_DOCUMENT_WEIGHT}", corpus="0")
    )
    ordered = with_window_columns(
        weighted,
        ["corpus"],
        ["address", "doc_id"],
        running={"place": ("sum", "weight")},
    )
    shard = f"(place - weight) DIV {shard_size} AS shard"
    return ordered.selectExpr("doc_id", "text_hash", "copies", "weight", "place", shard)


def _build_full_shingle_sets(
    texts: DataFrame, assignments: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Build the full shingle set of each document assigned to a shard, dropping duplicate rows."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in columnar.slice_batches(batches):
            sets = columnar.to_binary(
                *build_shingle_sets(batch["text"], similarity.words_per_shingle)
            )
            yield batch.drop_columns("text").append_column("shingles", sets)

    # Shard assignments grow with the corpus, so they are never broadcast. The join and the
    # deduplication share one shuffle.
    join_keys = ["doc_id", "text_hash"]
    sharded = texts.join(assignments.hint("shuffle_hash"), join_keys).dropDuplicates(
        join_keys
    )
    sharded = sharded.select("doc_id", "shard", "text")
    return sharded.mapInArrow(
        add_shingles, "doc_id bigint, shard bigint, shingles binary"
    )


def _build_prefix_index(
    sets: DataFrame, shard_counts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return, per ``shingle`` and ``shard``, the ``doc_ids`` that could match on that shingle."""

    def index_shard(shard: pa.Table, packed_counts: pa.Table) -> pa.Table:
        return (
            _find_shared_prefix_shingles(shard, packed_counts, similarity)
            if packed_counts.num_rows
            else pa.table({})
        )

    cogrouped = sets.groupBy("shard").cogroup(shard_counts.groupBy("shard"))
    return cogrouped.applyInArrow(
        index_shard, "shingle bigint, shard bigint, doc_ids array<bigint>"
    )


def _find_shared_prefix_shingles(
    shard: pa.Table, packed_counts: pa.Table, similarity: JaccardSimilarity
) -> pa.Table:
    """Find the prefix (rarest) shingles of each document that also occur in other shards."""
    shingles, offsets = columnar.from_binary(shard["shingles"], np.int64)
    shared, _ = columnar.from_binary(packed_counts["shingles"], np.int64)
    shard_counts, _ = columnar.from_binary(packed_counts["counts"], np.int64)
    hash_order = np.argsort(shared)
    indices = hash_order[
        np.minimum(np.searchsorted(shared[hash_order], shingles), len(shared) - 1)
    ]
    counts = np.where(shared[indices] == shingles, shard_counts[indices], 1)

    # The sort is stable, so every shard orders shingles with equal counts by hash.
    sizes = np.diff(offsets)
    doc_indices = columnar.offsets_to_parent_indices(offsets)
    prefixes = columnar.concat_ranges(
        offsets[:-1], sizes - similarity.least_overlap(sizes) + 1
    )
    rarest = np.lexsort((counts, doc_indices))[prefixes]
    rarest = rarest[counts[rarest] > 1]
    rarest = rarest[np.argsort(shingles[rarest])]
    runs = columnar.run_offsets(shingles[rarest])
    return pa.table(
        {
            "shingle": shingles[rarest[runs[:-1]]],
            "shard": np.full(len(runs) - 1, shard["shard"][0].as_py()),
            "doc_ids": pa.ListArray.from_arrays(
                runs, shard["doc_id"].to_numpy()[doc_indices[rarest]]
            ),
        }
    )


def _find_all_links(rarest: DataFrame, search: SearchFunction) -> DataFrame:
    """Find every link by probing all earlier shards that share a prefix shingle with a document."""
    targets = rarest.selectExpr("shingle", "shard AS target")
    return search(rarest.join(targets, "shingle").filter("target < shard"), True)


def _find_spanning_links(
    rarest: DataFrame, search: SearchFunction, store: MaterializeFunction
) -> DataFrame:
    """Find a subset of the links that yields the same connected components.

    The first pass probes only each shingle's earliest shard, which merges nearly all clusters.
    In the second pass, documents outside the shingle's largest cluster probe the shards where the
    shingle occurs in a cluster other than their own. The largest cluster sends no probes.
    """
    earliest = rarest.groupBy("shingle").agg(
        *to_aliased_columns(target="min(shard)", shards="count(*)")
    )
    initial_probes = rarest.join(earliest, "shingle").filter("target < shard")
    matches = search(initial_probes, True)
    pending = initial_probes.filter("shards > 2").selectExpr(
        "shingle", "shard", "explode(doc_ids) AS doc_id"
    )
    pending = store(pending)
    if pending.isEmpty():
        return matches

    postings = store(
        relabel(
            pending.withColumn("group", col("doc_id")),
            "group",
            _find_components(matches),
        )
        .groupBy("shingle", "shard", "group")
        .agg(*to_aliased_columns(doc_ids="collect_list(doc_id)"))
    )
    sizes = postings.groupBy("shingle", "group").agg(
        *to_aliased_columns(members="sum(size(doc_ids))")
    )
    largest = sizes.groupBy("shingle").agg(
        *to_aliased_columns(largest="max(struct(members, group)).group")
    )
    remaining_probes = (
        postings.join(largest, "shingle")
        .filter("group != largest")
        .join(
            postings.selectExpr("shingle", "shard AS target", "group AS met"), "shingle"
        )
        .filter("met != group AND (target < shard OR target > shard AND met = largest)")
    )
    return matches.union(search(remaining_probes, False))


def _visits(meetings: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` and ``target`` shard to probe."""
    distinct_ids = to_aliased_columns(
        doc_ids="array_distinct(flatten(collect_list(doc_ids)))"
    )
    by_shard_pair = meetings.groupBy("shard", "target").agg(*distinct_ids)
    return by_shard_pair.selectExpr("explode(doc_ids) AS doc_id", "target")


def _assign_search_batches(
    assignments: DataFrame, probes: DataFrame, shard_size: int, include_local: bool
) -> DataFrame:
    """Split each shard's probes into bounded batches, replicating its local documents to each.

    If ``include_local`` is true, the local documents are also queries in the first batch.
    """
    probe_docs = assignments.drop("shard").join(
        probes.withColumnRenamed("target", "shard"), "doc_id"
    )
    batch_counts = probe_docs.groupBy("shard").agg(
        *to_aliased_columns(sittings=f"ceil(sum(weight) / {shard_size})")
    )
    local_docs = assignments.join(
        batch_counts, "shard", "left" if include_local else "inner"
    ).selectExpr(
        "*",
        "false AS is_visitor",
        "explode(sequence(0L, coalesce(sittings, 1) - 1)) AS sitting",
    )
    probe_docs = probe_docs.join(batch_counts, "shard").selectExpr(
        "*", "true AS is_visitor", "pmod(xxhash64(doc_id), sittings) AS sitting"
    )
    is_query = f"is_visitor OR {include_local} AND sitting = 0 AS is_query"
    plan = local_docs.unionByName(probe_docs)
    return plan.selectExpr("* EXCEPT (text_hash, weight, sittings)", is_query)


def _search_batches(
    sittings: DataFrame, shards: int, similarity: JaccardSimilarity
) -> DataFrame:
    """Return rows of ``doc_id``, its ``links`` count in a batch, and a same-cluster ``partner``."""

    def search(batch: pa.Table) -> pa.Table:
        return _search_batch(batch, similarity)

    by_batch = repartition_and_group(sittings, shards, "shard", "sitting")
    return by_batch.applyInArrow(search, "doc_id bigint, partner bigint, links bigint")


def _search_batch(batch: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    batch = batch.sort_by([("is_visitor", "ascending"), ("place", "ascending")])
    shingles, offsets = columnar.from_binary(batch["shingles"], np.int64)
    sizes = np.diff(offsets)
    copies = batch["copies"].to_numpy()
    min_overlaps = similarity.least_overlap(sizes).tolist()
    n_local = np.count_nonzero(~batch["is_visitor"].to_numpy())
    index = InvertedIndex(shingles[: offsets[n_local]], offsets[: n_local + 1])

    roots = np.arange(len(sizes))
    link_counts = np.zeros(len(sizes), dtype=np.int64)
    for query in np.flatnonzero(batch["is_query"].to_numpy()).tolist():
        terms = shingles[offsets[query] : offsets[query + 1]]
        candidates, overlaps = index.search(
            terms, min_overlaps[query], before=min(query, n_local)
        )
        neighbours = candidates[
            similarity.links(overlaps, sizes[query], sizes[candidates])
        ]
        if len(neighbours):
            link_counts[query] += copies[neighbours].sum()
            link_counts[neighbours] += copies[query]
            neighbour_roots = np.unique(roots[neighbours])
            roots[query] = neighbour_roots[0]
            if len(neighbour_roots) > 1:
                roots[np.isin(roots, neighbour_roots)] = neighbour_roots[0]
    doc_ids = batch["doc_id"].to_numpy()
    matches = pa.table(
        {"doc_id": doc_ids, "partner": doc_ids[roots], "links": link_counts}
    )
    return matches.filter(link_counts > 0)


def _find_components(matches: DataFrame) -> DataFrame:
    return connected_components(matches.selectExpr("doc_id AS a", "partner AS b"))


def _label_groups(representatives: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each ``fingerprint`` with its cluster id (``leader``) and ``links`` count per copy."""
    labels = _find_components(matches)
    cluster_ids = labels.groupBy("component").agg(
        *to_aliased_columns(leader="min(node)")
    )
    doc_clusters = join_lookup(labels, cluster_ids, ["component"]).selectExpr(
        "node AS doc_id", "leader"
    )
    link_counts = matches.groupBy("doc_id").agg(*to_aliased_columns(links="sum(links)"))
    output_cols = to_aliased_columns(
        leader="coalesce(leader, doc_id)", links="coalesce(links, 0) + copies - 1"
    )
    joined = representatives.join(doc_clusters, "doc_id", "left").join(
        link_counts, "doc_id", "left"
    )
    return joined.select("fingerprint", *output_cols).filter("links > 0")
