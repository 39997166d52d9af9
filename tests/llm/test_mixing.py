"""Tests for the domain classifier on held-out labels and for sampling rates against targets."""

import random
from collections import Counter

import numpy as np
import pytest

from beatbook.llm import queries
from beatbook.llm.domain_model import train_domain_model, with_domain_memberships
from beatbook.llm.mixing import sample_mixture, fit_sampling_rates, plan_mixture
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, with_clashing_columns
from tests.support import create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def members(spark):
    rng = np.random.default_rng(0)
    rows = zip(
        rng.integers(0, 500, 2000).tolist(),
        rng.dirichlet([0.6, 0.2, 0.1], 2000).tolist(),
    )
    return create_df(spark, "tokens bigint, memberships array<double>", rows)


def collect_contributions_and_rates(rates_df) -> tuple[np.ndarray, np.ndarray]:
    rows = rates_df.collect()
    contributions = np.array([np.multiply(row.tokens, row.memberships) for row in rows])
    return contributions, np.array([row.rate for row in rows])


def test_classifier_predicts_domains_of_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = queries.train_corpus_domain_model(
        docs_df, labels_df.filter("doc_id % 4 != 0")
    )
    predictions = with_domain_memberships(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), model
    ).collect()
    true_domains = [2 if row.toxic else 1 - row.quality for row in predictions]
    num_errors = sum(
        np.argmax(row.memberships) != domain
        for row, domain in zip(predictions, true_domains)
    )
    assert num_errors < 0.5 * np.count_nonzero(true_domains)


def test_expected_token_counts_match_feasible_targets(members):
    target_weights = np.array([0.4, 0.35, 0.25])
    contributions, rates = collect_contributions_and_rates(
        fit_sampling_rates(members, target_weights, 300_000, 2.0)
    )
    assert rates @ contributions == pytest.approx(300_000 * target_weights, abs=300)
    assert rates.min() == 0 and rates.max() == 2


def test_squared_error_is_near_optimal_for_infeasible_targets(members):
    target_weights = np.array([0.0, 0.3, 0.7])
    contributions, rates = collect_contributions_and_rates(
        fit_sampling_rates(members, target_weights, 400_000, 1.5)
    )
    domain_tokens = contributions.sum(axis=0)
    doc_tokens = np.maximum(contributions.sum(axis=1), 1)

    def compute_residuals(rates: np.ndarray) -> np.ndarray:
        return rates @ contributions - 400_000 * target_weights

    optimal_rates = np.ones(len(rates))
    for _ in range(5000):
        optimal_rates = np.clip(
            optimal_rates
            - contributions
            @ (compute_residuals(optimal_rates) / domain_tokens)
            / doc_tokens,
            0,
            1.5,
        )
    assert np.sum(compute_residuals(rates) ** 2 / domain_tokens) <= 1.02 * np.sum(
        compute_residuals(optimal_rates) ** 2 / domain_tokens
    )


def test_keeps_all_documents_when_memberships_are_identical(members):
    identical_df = members.selectExpr(
        "tokens + 1 AS tokens", "array(0.2D, 0.4D, 0.4D) AS memberships"
    )
    _, rates = collect_contributions_and_rates(
        fit_sampling_rates(identical_df, np.array([0.9, 0.1, 0.0]), None, 1.0)
    )
    assert rates == pytest.approx(1)


def test_raises_when_rates_do_not_converge(members):
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_sampling_rates(
            members, np.array([0.4, 0.35, 0.25]), 300_000, 2.0, max_iterations=1
        )


def test_sampled_corpus_matches_target_weights_with_rows_unchanged(spark):
    rng = random.Random(1)
    domains = ["news"] * 900 + ["code"] * 100
    docs = [
        (doc_id, f"{domain} {generate_text(rng, 19)}")
        for doc_id, domain in enumerate(domains)
    ]
    labels = [
        *enumerate(domains),
        (None, "news"),
        (5000, "code"),
        (0, None),
        (1, "poems"),
    ][::2]
    edge_cases = [(2000, None), (2001, " "), (None, docs[-1][1]), docs[-1]]
    docs_df = with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, docs + edge_cases)
    )
    labels = create_df(spark, "doc_id bigint, domain string", labels)

    model = train_domain_model(docs_df, labels, ["news", "code"], max_examples=400)
    plan_df = plan_mixture(docs_df, model, {"news": 7, "code": 3})
    sampled_df = sample_mixture(docs_df, plan_df)
    assert (
        sampled_df.columns == docs_df.columns and sampled_df.subtract(docs_df).isEmpty()
    )
    sampled_rows = collect_sorted_rows(sampled_df, "doc_id", "text")
    assert Counter(text.split()[0] for _, text in sampled_rows) == pytest.approx(
        {"news": 700, "code": 300}, rel=0.08
    )
    planned_ids = [
        doc_id
        for doc_id, copies in collect_sorted_rows(plan_df, "doc_id", "copies")
        for _ in range(copies)
    ]
    assert [doc_id for doc_id, _ in sampled_rows] == planned_ids and not {
        2000,
        2001,
    } & set(planned_ids)

    with pytest.raises(ValueError, match="weight"):
        plan_mixture(docs_df, model, {"poems": 1})
