"""Resample a corpus to target domain weights when documents have soft domain memberships.

Document ``i`` has ``n_i`` tokens and memberships ``p_i``. Sampled at rate ``r_i``, it is expected
to add ``r_i n_i p_id`` tokens to domain ``d``. The rates minimise

    sum over d of (expected tokens_d - target_d) ** 2 / available tokens_d

subject to ``0 <= r_i <= max_rate``, by projected gradient descent with Barzilai-Borwein step sizes.
A gradient step is one number per domain, so tasks recompute their documents' rates from the list of
steps, and each iteration is a single aggregation with no writes.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, expr, inline, struct

from beatbook.llm import columnar
from beatbook.llm.domain_model import DomainModel, with_domain_memberships
from beatbook.llm.stages import join_decisions, select_keyed_texts, workspace
from beatbook.sources.scratch import materialize

MAX_STEP_SIZE = 1000.0


class _DescentMetrics(NamedTuple):
    """Results of gradient steps: tokens per domain, the last step's squared norm, the max rate."""

    totals: np.ndarray
    movement: float
    top_rate: float


def plan_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build a sampling plan with one row per input row.

    The columns are ``doc_id``, ``text_hash``, ``tokens``, ``memberships``, ``rate`` and ``copies``.
    ``weights`` gives each domain's share of ``token_budget``; omitted domains get zero. The budget
    defaults to the corpus size, or less if the highest-weighted domain cannot fill its share.
    Infeasible targets are approximated by least squares. ``copies`` is the rate, stochastically
    rounded using a hash of the row and the ``seed``.

    A text that is null or has no words adds no tokens and has rate 0. Ids may be null or
    duplicated; identical rows get the same number of copies. Other columns are ignored, and empty
    input returns no rows.
    """
    shares = np.array(
        [weights.get(domain, 0.0) for domain in model.domains], dtype=np.float64
    )
    if set(weights) - set(model.domains) or shares.min() < 0 or not shares.sum() > 0:
        raise ValueError(
            f"Give some of {', '.join(model.domains)} a weight, and none below 0."
        )
    shares /= shares.sum()
    with workspace(docs.sparkSession) as store:
        scored = store(
            with_domain_memberships(
                select_keyed_texts(docs, id_column, text_column), model
            )
        )
        with_rates = fit_sampling_rates(scored, shares, token_budget, max_rate)
        jitter = f"pmod(xxhash64({seed}, doc_id, text_hash), {2**32}) / {2**32}"
        return materialize(
            with_rates.withColumn("copies", expr(f"floor(rate + {jitter})"))
        )


def sample_mixture(
    docs: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, according to its ``copies`` in ``plan``."""
    counts = (
        plan.filter("copies > 0").select("doc_id", "text_hash", "copies").distinct()
    )
    counts = materialize(counts)
    joined = join_decisions(docs, counts, "inner", id_column, text_column)
    return joined.select(
        inline(array_repeat(struct(docs["*"]), counts["copies"].cast("int")))
    )


def fit_sampling_rates(
    scored: DataFrame,
    shares: np.ndarray,
    token_budget: float | None,
    max_rate: float,
    tolerance: float = 1e-3,
    max_iterations: int = 300,
) -> DataFrame:
    """Add a sampling ``rate`` to a materialized DataFrame of ``tokens`` and ``memberships``.

    Optimization starts from uniform rates. It stops when every domain is within ``tolerance`` of
    its share of the budget, or of the mixture if there is no budget. It also stops when a step
    barely reduces the loss, and raises ``RuntimeError`` if neither happens in ``max_iterations``.
    """
    width = len(shares)
    available = _evaluate_steps(scored, width, 1.0, [], 1.0).totals
    default_budget = min(
        available.sum(), max_rate * available[shares.argmax()] / shares.max()
    )
    targets = shares * (default_budget if token_budget is None else token_budget)
    scales = np.maximum(available, 1.0)
    start = min(1.0 if token_budget is None else token_budget / scales.sum(), max_rate)

    def loss(totals: np.ndarray) -> float:
        return np.sum(np.square(totals - targets) / scales)

    # With this scaling, a step size of 1 never increases the loss.
    steps, totals, top_rate, step_size = [], start * available, start, 1.0
    for _ in range(max_iterations):
        total_tokens = totals.sum() if token_budget is None else token_budget
        if np.abs(totals - shares * total_tokens).max() <= tolerance * total_tokens:
            break
        step = step_size * (totals - targets) / scales
        new_totals, squared_norm, new_top_rate = _evaluate_steps(
            scored, width, start, [*steps, step], max_rate
        )
        improvement = loss(totals) - loss(new_totals)
        if improvement <= tolerance * loss(totals):
            if step_size == 1.0:
                break
            step_size = max(1.0, step_size / 8)
            continue
        curvature = np.sum(np.square(new_totals - totals) / scales)
        step_size = float(np.clip(squared_norm / curvature, 1.0, MAX_STEP_SIZE))
        steps, totals, top_rate = [*steps, step], new_totals, new_top_rate
    else:
        raise RuntimeError(
            f"The mixing rates did not settle in {max_iterations} iterations."
        )

    # Uniform downsampling does not change the domain shares, so undo it if there is no budget.
    is_downsampled = token_budget is None and 0 < top_rate < start
    rate_multiplier = start / top_rate if is_downsampled else 1.0

    def add_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            memberships = columnar.to_matrix(batch["memberships"], width)
            _, rates = _apply_gradient_steps(memberships, start, steps, max_rate)
            has_tokens = batch["tokens"].to_numpy() > 0
            yield batch.append_column("rate", rates * rate_multiplier * has_tokens)

    return scored.mapInArrow(add_rates, f"{scored.schema.toDDL()}, rate double")


def _apply_gradient_steps(
    memberships: np.ndarray, start: float, steps: Sequence[np.ndarray], max_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rates before and after the last step, clipping to ``[0, max_rate]`` each step."""
    prev_rates = rates = np.full(len(memberships), start, dtype=np.float64)
    for step in steps:
        prev_rates = rates
        rates = np.clip(rates - memberships @ step, 0, max_rate)
    return prev_rates, rates


def _evaluate_steps(
    scored: DataFrame,
    width: int,
    start: float,
    steps: Sequence[np.ndarray],
    max_rate: float,
) -> _DescentMetrics:
    apply_steps = partial(
        _apply_gradient_steps, start=start, steps=steps, max_rate=max_rate
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"].to_numpy()
            memberships = columnar.to_matrix(batch["memberships"], width)
            prev_rates, rates = apply_steps(memberships)
            sums = np.append(
                (tokens * rates) @ memberships, tokens @ np.square(rates - prev_rates)
            )
            yield pa.record_batch({"sums": [sums], "top": [rates.max(initial=0.0)]})

    inputs = scored.select("tokens", "memberships")
    partials = inputs.mapInArrow(aggregate_batches, "sums array<double>, top double")
    aggs = [*(f"sum(sums[{i}])" for i in range(width + 1)), "max(top)"]
    *totals, squared_norm, top_rate = (
        value or 0.0 for value in partials.selectExpr(*aggs).first()
    )
    return _DescentMetrics(np.array(totals), squared_norm, top_rate)
