"""Tests for the built-in queries and the pipeline on realistic, edge-case and empty corpora."""

import os
import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from beatbook.duckdb_sql import get_job_sql
from beatbook.llm import queries
from beatbook.llm.__main__ import main
from beatbook.llm.tokens import ID_TYPE
from beatbook.sources.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    replace_random_words,
    generate_text,
    run_duckdb,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows

JOBS_WITH_SQL = [
    queries.best_inner_products,
    queries.similar_documents,
    queries.archived_pages,
]
JOBS_WITHOUT_SQL = [
    corpus_pipeline.run,
    queries.packed_sequences,
    queries.url_verdicts,
    queries.mixing_rates,
    queries.secret_findings,
    queries.corpus_languages,
    queries.nearest_embeddings,
    queries.pseudonymized_documents,
]


@pytest.mark.parametrize("query", JOBS_WITH_SQL)
def test_query_matches_duckdb_sql(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir), run_duckdb(sample_dir, get_job_sql(query))
    )


def test_cli_runs_query(spark, sample_dir, tmp_path):
    main(["secret_findings", "--data-dir", sample_dir, "--save-to", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).filter("n_hex > 0").count() > 0


def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = pool.map(
            lambda query: query(spark.newSession(), data_dir).count(),
            JOBS_WITHOUT_SQL + JOBS_WITH_SQL,
        )
        assert set(counts) == {0}


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    languages = list(SYLLABLES) * 40
    texts = [generate_text(rng, 150, language) for language in languages]
    # Synthetic cases: toxic documents, a phone number, duplicates, very long and unusable texts.
    toxic_ids = range(80, 120)
    for doc_id in toxic_ids:
        texts[doc_id] += " you rude fool"
    texts[0] += " call +1 (877) 555-0142"
    texts += [
        texts[3],
        replace_random_words(rng, texts[6], 1),
        generate_text(rng, 5000),
        None,
        "",
        "404 ---",
    ]
    languages += [None] * 6
    sources = [None, "web"] * len(texts)
    documents = [
        (n, text, languages[n], sources[n], None) for n, text in enumerate(texts)
    ]
    labels = [(n, 1, int(n in toxic_ids)) for n in range(120)] + [(120, None, None)]
    data_dir = write_corpus(
        tmp_path, documents=documents + documents[:2], labels=labels
    )

    docs_df = with_clashing_columns(queries.read_table(spark, data_dir, "documents"))
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, rows_by_stage[name] = result_df, collect_sorted_rows(
            result_df, "doc_id", "text"
        )
    ids_by_stage = {
        name: [doc_id for doc_id, _ in rows] for name, rows in rows_by_stage.items()
    }
    assert ids_by_stage["language_id"] == sorted([0, 1, *range(123)])
    assert ids_by_stage["near_duplicates"] == ids_by_stage["pii"] == [*range(120), 122]
    assert (
        rows_by_stage["pii"][1:] == rows_by_stage["near_duplicates"][1:]
        and "555-0142" not in rows_by_stage["pii"][0][1]
    )
    assert [n for n in ids_by_stage["mixing"] if n not in toxic_ids] == [
        *range(80),
        122,
    ]
    assert len(set(ids_by_stage["mixing"]) & set(toxic_ids)) < 12

    pieces = sorted(corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect())
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in pieces)
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_NAME}"
    )
    assert np.frombuffer(b"".join(piece.ids for piece in pieces), ID_TYPE).tolist() == [
        token_id
        for _, text in rows_by_stage["mixing"]
        for token_id in [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    ]
