"""Tests for language identification: held-out accuracy and the effect of each signal."""

import random

import numpy as np
import pytest

from beatbook.llm import urls
from beatbook.llm.language import identify_languages, filter_by_language
from beatbook.llm.language_model import HASH_BITS, LanguageModel, train_language_model
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows

HINTED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, tag string, site string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(0)
    examples = [
        (generate_text(rng, 80, language), language)
        for language in list(SYLLABLES) * 30
    ]
    examples += [(None, "en"), ("", "en"), ("unlabelled", None), ("unlabelled", "")]
    return train_language_model(create_df(spark, "text string, lang string", examples))


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    model = train_language_model(
        docs_df.filter("doc_id % 2 = 0"), examples_per_language=40
    )
    predictions = identify_languages(
        docs_df.filter("doc_id % 2 = 1"), model, ["lang"]
    ).collect()
    assert len(predictions) == docs_df.count() // 2
    assert np.mean([row.lang == row.language for row in predictions]) > 0.99


def test_posteriors_follow_bayes_rule_for_uninformative_text(spark):
    log_probabilities = np.zeros((3, 2**HASH_BITS), dtype=np.float32)
    log_probabilities[2] = -1000
    uninformative_model = LanguageModel(("de", "fr", "und"), log_probabilities)
    rows = [
        (0, "x", "fr-CA", "a.site.co.uk"),
        (1, "x", None, "A.site.co.uk:80"),
        (2, "x", "xx", "b.site.co.uk"),
        (3, "x", "FR", "other.de"),
        (4, "x", None, None),
    ]
    declared_weight = 1 + 3 * 0.85 / 0.15
    tld_weight = 1 + 3 * 0.6 / 0.4
    likelihoods = np.array(
        [
            [1, declared_weight, 0],
            [1, 1, 0],
            [1, 1, 0],
            [tld_weight, declared_weight, 0],
            [1, 1, 0],
        ]
    )
    soft_counts = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    corpus_prior = (soft_counts.sum(axis=0) + 1) / (5 + 3)

    def compute_smoothed_prior(
        doc_ids: list[int], parent_prior: np.ndarray
    ) -> np.ndarray:
        return (soft_counts[doc_ids].sum(axis=0) + 2 * parent_prior) / (
            len(doc_ids) + 2
        )

    domain_prior = compute_smoothed_prior([2], corpus_prior)
    priors = [
        compute_smoothed_prior([1], domain_prior),
        compute_smoothed_prior([0], domain_prior),
        compute_smoothed_prior([0, 1], corpus_prior),
    ]
    posteriors = likelihoods * [*priors, corpus_prior, corpus_prior]
    posteriors /= posteriors.sum(axis=1, keepdims=True)
    predictions_df = identify_languages(
        create_df(spark, HINTED_DOCUMENT_SCHEMA, rows),
        uninformative_model,
        declared_column="tag",
        host_column="site",
        prior_strength=2,
    )
    assert collect_sorted_rows(predictions_df) == [
        (
            doc_id,
            uninformative_model.languages[posterior.argmax()],
            pytest.approx(posterior.max()),
        )
        for doc_id, posterior in enumerate(posteriors)
    ]


def test_unambiguous_text_overrides_hints_and_unknown_language_is_undetermined(
    spark, model
):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 20, "fr").upper(),
        "выдуманный текст для проверки",
        "12 -- 34",
        "",
        None,
    ]
    texts += [generate_text(rng, 100_000, "de"), *[generate_text(rng, 20, "de")] * 50]
    docs_df = create_df(
        spark,
        HINTED_DOCUMENT_SCHEMA,
        [(min(i, 6), text, "de", "a.de") for i, text in enumerate(texts)],
    )
    predictions_df = identify_languages(
        with_clashing_columns(docs_df), model, declared_column="tag", host_column="site"
    )
    full_confidence = pytest.approx(1)
    assert [row[1:] for row in collect_sorted_rows(predictions_df)] == (
        [("fr", full_confidence), ("und", full_confidence)]
        + [("und", None)] * 3
        + [("de", full_confidence)] * 51
    )


def test_filter_by_language_returns_only_matching_rows_unchanged(spark, model):
    rng = random.Random(2)
    english = generate_text(rng, 20)
    german = generate_text(rng, 20, "de")
    docs = [
        (1, english),
        (1, english),
        (1, german),
        (None, english),
        (None, german),
        (2, None),
    ]
    docs_df = with_clashing_columns(create_df(spark, DOCUMENT_SCHEMA, docs))
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, ["en"])
    ) == collect_sorted_rows(docs_df.filter(docs_df.text == english))


def test_extracts_visible_text_and_declared_language_from_html(spark):
    html = "<HTML xml:lang='pt-BR'><script>a='</p>'</script><!-- <b>no</b> -->"
    html += "<p>um&nbsp;dois<style>"
    pages_df = create_df(spark, "html string", [(html,)])
    text, tag = pages_df.selectExpr(
        urls.extract_visible_text("html"), urls.extract_declared_language("html")
    ).first()
    assert (text.split(), tag) == (["um", "dois"], "pt-BR")
