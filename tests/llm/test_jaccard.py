"""Tests for T-occurrence search and the Jaccard similarity join against brute-force results."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from beatbook.llm import columnar, jaccard, shingles
from beatbook.llm.divide_skip import InvertedIndex, merge_skip
from beatbook.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    cluster_by_brute_force,
    replace_random_words,
    generate_text,
    get_shingles,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows, settings

SHORT_TEXTS = [
    None,
    "",
    " \n",
    "",
    "one",
    "ONE\t",
    "one two",
    "two one",
    "É",
    "é",
    "a\xa0b",
    "a b",
]


def generate_near_duplicate_corpus() -> list[tuple]:
    """Generate exact and near duplicates, sliding windows, shared passages and a very long pair."""
    rng = random.Random(0)
    texts = [*SHORT_TEXTS, "x " * 9, "x " * 50, *[generate_text(rng, 30)] * 40]
    base_text, passage, chain_text, long_text = (
        generate_text(rng, num_words) for num_words in (90, 70, 220, 30_000)
    )
    texts += [
        replace_random_words(rng, base_text, rng.randint(1, 3)) for _ in range(330)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(60)]
    texts += [
        " ".join(chain_text.split()[start : start + 100]) for start in range(0, 120, 6)
    ]
    texts += [long_text, replace_random_words(rng, long_text, 300)]
    for _ in range(80):
        words = generate_text(rng, rng.randint(4, 60)).split()
        texts += [
            " ".join(words),
            " ".join(words[: len(words) * rng.randint(78, 92) // 100]),
        ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-50))


@hypothesis_settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sets(st.integers(0, 20)), st.integers(1, 4))),
    st.integers(1, 9),
)
def test_merge_skip_matches_brute_force(weighted_lists, min_weight):
    totals = Counter()
    for values, weight in weighted_lists:
        totals.update(dict.fromkeys(values, weight))
    posting_lists = [sorted(v) for v, _ in weighted_lists]
    weights = [w for _, w in weighted_lists]
    assert list(merge_skip(posting_lists, weights, min_weight)) == sorted(
        value for value, total in totals.items() if total >= min_weight
    )


def test_index_search_matches_brute_force_across_blocks():
    rng = np.random.default_rng(1)
    incidence = rng.random((700, 60)) < np.linspace(0.002, 0.98, 60)
    incidence[:, 30] = incidence[:, 31]
    index = InvertedIndex(
        np.nonzero(incidence)[1], columnar.lengths_to_offsets(incidence.sum(axis=1))
    )
    for _ in range(200):
        query = np.flatnonzero(rng.random(65) < 0.3)
        min_overlap = int(rng.integers(1, len(query)))
        id_limit = int(rng.integers(1, 701))
        overlaps = incidence[:id_limit, query[query < 60]].sum(axis=1)
        match_ids, match_overlaps = index.search(query, min_overlap, id_limit)
        assert match_ids.tolist() == np.flatnonzero(overlaps >= min_overlap).tolist()
        assert match_overlaps.tolist() == overlaps[match_ids].tolist()


def test_hashed_shingles_preserve_set_sizes_and_overlaps():
    rng = random.Random(2)
    texts = [
        *SHORT_TEXTS,
        *("".join(rng.choices("aAb \n\x0b\x1c", k=20)) for _ in range(150)),
    ]
    hashes, offsets = shingles.build_shingle_sets(pa.array(texts), 3)
    sets = [
        (set(part), get_shingles(t, 3))
        for part, t in zip(np.split(hashes, offsets[1:]), texts)
    ]
    assert np.diff(offsets).tolist() == [len(raw) for _, raw in sets]
    assert all(
        len(a & b) == len(raw_a & raw_b) for a, raw_a in sets for b, raw_b in sets
    )


@pytest.mark.parametrize(
    "size, threshold, shard_size", [(4, "0.85", 3000), (5, "0.8", 60_000)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, size, threshold, shard_size
):
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 10_000)
    docs = generate_near_duplicate_corpus()
    docs_df = with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*docs, *docs[:9], (None, "one")])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clusters_df = cluster_near_duplicates(
            docs_df.repartition(3), size, float(threshold), shard_size=shard_size
        )
    assert collect_sorted_rows(clusters_df) == cluster_by_brute_force(
        docs, size, threshold
    )


def test_skipping_link_counts_gives_same_clusters_with_fewer_shard_probes(
    spark, monkeypatch
):
    docs = generate_near_duplicate_corpus()
    probe_counts = []
    plan_probes = jaccard._visits

    def record_probe_count(candidates_df):
        probe_counts.append(plan_probes(candidates_df).count())
        return plan_probes(candidates_df)

    monkeypatch.setattr(jaccard, "_visits", record_probe_count)
    rng = random.Random(4)
    original = generate_text(rng, 200)
    near_duplicates = [
        (doc_id, replace_random_words(rng, original, 1)) for doc_id in range(1000, 1500)
    ]
    docs_df = create_df(spark, DOCUMENT_SCHEMA, docs + near_duplicates)
    clusters = collect_sorted_rows(
        cluster_near_duplicates(docs_df, 4, 0.85, shard_size=2000, count_links=False)
    )
    assert clusters == [
        row[:3] for row in cluster_by_brute_force(docs + near_duplicates, 4, "0.85")
    ]
    # The added near duplicates alone fill 60 shards; counting their links would take 15,000 probes.
    assert len(probe_counts) == 2 and sum(probe_counts) < 8000


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    docs = [
        (7, text),
        (3, replace_random_words(rng, text, 1)),
        (9, text.upper()),
        (4, other_text),
        (4, other_text),
    ]
    docs += [(5, None), (6, ""), (8, ""), (None, text)]
    docs_df = with_clashing_columns(create_df(spark, DOCUMENT_SCHEMA, docs))
    expected_df = docs_df.filter("doc_id IS NULL OR doc_id NOT IN (7, 9)").distinct()
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        expected_df
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(create_df(spark, DOCUMENT_SCHEMA, []), threshold=0)
