"""Language identification that combines the text with its declared language and URL hints.

    P(language | row) ~ P(text | language) P(declared | language) P(TLD | language)
                        P(language | host)

The host prior is estimated from the host's other rows. When those are few, it is smoothed towards
the domain prior, which is in turn smoothed towards the corpus prior.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    struct,
    try_element_at,
)

from beatbook.functions import double, let, to_aliased_columns, quoted
from beatbook.llm.language_model import (
    UNDETERMINED,
    LanguageModel,
    with_text_likelihoods,
)
from beatbook.llm.stages import column, join_decisions, select_keyed_texts, workspace
from beatbook.llm.urls import normalize_host, extract_domain, extract_tld
from beatbook.operators.joins import join_lookup
from beatbook.sources.scratch import materialize

# For each language, the country-code TLDs where it is the dominant language.
COUNTRY_TLDS = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fi": "fi",
    "fr": "fr mc",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    key_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    declared_column: str | None = None,
    host_column: str | None = None,
    declared_trust: float = 0.85,
    tld_trust: float = 0.6,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Return each row's ``key_columns``, predicted ``language`` and posterior ``confidence``.

    ``declared_column`` holds a tag such as ``de-AT``, and ``host_column`` a host or any other
    source name. A hint's trust is the probability that it is informative rather than random.
    ``prior_strength`` is the pseudo-count, in rows, of the domain prior for a host and of the
    corpus prior for a domain. Null or unknown hints are ignored, and rows without a host use the
    corpus prior.

    A text that fits none of the model's languages is labelled ``und``. A text that is null or has
    no letters is also ``und``, with a null confidence. Ties are broken alphabetically. Keys may be
    null or duplicated, other columns are ignored, and empty input returns no rows.
    """

    def normalize_hint(name: str | None) -> Column:
        return lower(coalesce(column(name, "string"), lit(""))) if name else lit("")

    inputs = df.select(
        struct(*map(quoted, key_columns)).alias("key"),
        column(text_column, "string").alias("text"),
        regexp_extract(normalize_hint(declared_column), "[a-z]+", 0).alias("declared"),
        normalize_hint(host_column).alias("host"),
    ).withColumn("host", expr(normalize_host("host")))
    width = len(model.languages)
    with workspace(df.sparkSession) as store:
        scored = with_text_likelihoods(inputs, model)
        scored = store(_add_hints(scored, model.languages, declared_trust, tld_trust))
        hosts = store(_aggregate_votes(scored, "host", "vote", width))
        hosts = hosts.withColumn("domain", expr(extract_domain("host")))
        domains = store(_aggregate_votes(hosts, "domain", "host_votes", width))
        vote_totals = store(
            join_lookup(hosts, domains, ["domain"]).filter("host != ''")
        )
        corpus_votes = domains.agg(
            expr(_elementwise_sum("domain_votes", width))
        ).first()[0]
        corpus_prior = [
            (votes + 1) / (sum(corpus_votes) + width) for votes in corpus_votes
        ]

        prior = _host_prior(corpus_prior, prior_strength)
        posterior = _softmax(
            f"zip_with(evidence, {prior}, (fit, share) -> fit + ln(share))"
        )
        posteriors = join_lookup(scored, vote_totals, ["host"], "left")
        posteriors = posteriors.select("key", *to_aliased_columns(posterior=posterior))
        best_index = expr("int(array_position(posterior, array_max(posterior))) - 1")
        best_language = get(lit(list(model.languages)), best_index)
        predictions = materialize(
            posteriors.select(
                "key",
                coalesce(best_language, lit(UNDETERMINED)).alias("language"),
                array_max("posterior").alias("confidence"),
            )
        )
        return predictions.select("key.*", "language", "confidence")


def is_accepted(
    min_confidence: float = 0.5, allowed: Collection[str] | None = None
) -> Column:
    """Build a filter for confident ``identify_languages`` rows in a known, allowed language."""
    is_confident = (col("language") != UNDETERMINED) & (
        col("confidence") >= min_confidence
    )
    return (
        is_confident
        if allowed is None
        else is_confident & col("language").isin(list(allowed))
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    allowed: Collection[str] | None = None,
    min_confidence: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str | None = None,
) -> DataFrame:
    """Keep the rows that pass ``is_accepted``, unchanged; by default any known language is allowed.

    Rows with the same id and text are kept or dropped together. A model with no trained languages
    has no basis for rejecting rows, so all are kept.
    """
    if model.languages == (UNDETERMINED,):
        return docs
    host = column(host_column, "string") if host_column else lit("")
    texts = select_keyed_texts(docs, id_column, text_column, host.alias("host"))
    predictions = identify_languages(
        texts, model, ("doc_id", "text_hash"), host_column="host"
    )
    rejected = predictions.filter(~is_accepted(min_confidence, allowed)).select(
        "doc_id", "text_hash"
    )
    rejected = materialize(rejected.distinct())
    return join_decisions(docs, rejected, "left_anti", id_column, text_column)


def _add_hints(
    scored: DataFrame, languages: Sequence[str], declared_trust: float, tld_trust: float
) -> DataFrame:
    """Combine text and hint scores into per-language log ``evidence`` and its softmax, ``vote``."""
    tld_map = {tld: name for name, tlds in COUNTRY_TLDS.items() for tld in tlds.split()}
    tld_map = map_from_arrays(lit(list(tld_map)), lit(list(tld_map.values())))
    with_hints = scored.withColumns(
        {
            "suggested": try_element_at(tld_map, expr(extract_tld("host"))),
            "languages": lit([name.lower() for name in languages]),
        }
    )

    def log_ratio(hint: str, trust: float) -> str:
        odds = double(trust * len(languages) / (1 - trust))
        return f"IF(language = {hint}, log1p({odds}), 0)"

    hint_score = (
        f"{log_ratio('declared', declared_trust)} + {log_ratio('suggested', tld_trust)}"
    )
    evidence = (
        f"zip_with(text_evidence, languages, (fit, language) -> fit + {hint_score})"
    )
    with_evidence = with_hints.select(
        "key", "host", *to_aliased_columns(evidence=evidence)
    )
    return with_evidence.select("*", *to_aliased_columns(vote=_softmax("evidence")))


def _aggregate_votes(df: DataFrame, level: str, votes: str, width: int) -> DataFrame:
    return df.groupBy(level).agg(
        expr(_elementwise_sum(votes, width)).alias(f"{level}_votes")
    )


def _elementwise_sum(votes: str, width: int) -> str:
    return (
        f"array({', '.join(f'coalesce(sum({votes}[{i}]), 0)' for i in range(width))})"
    )


def _host_prior(corpus_prior: Sequence[float], strength: float) -> str:
    """Build SQL for the leave-one-out host prior, counting each vote at only one level."""

    def smooth(votes: str, child_votes: str, parent: str) -> str:
        others = f"zip_with({votes}, {child_votes}, (whole, part) -> greatest(whole - part, 0))"
        pooled = f"zip_with({others}, {parent}, (seen, share) -> seen + {double(strength)} * share)"
        return _normalize_weights(pooled)

    corpus_expr = f"array({', '.join(map(double, corpus_prior))})"
    host_expr = smooth(
        "host_votes", "vote", smooth("domain_votes", "host_votes", corpus_expr)
    )
    return f"coalesce({host_expr}, {corpus_expr})"


def _softmax(log_weights: str) -> str:
    weights = let(
        "top", "array_max(logs)", "transform(logs, entry -> exp(entry - top))"
    )
    return _normalize_weights(let("logs", log_weights, weights))


def _normalize_weights(weights: str) -> str:
    total = "aggregate(weights, 0D, (so_far, weight) -> so_far + weight)"
    normalized = let("total", total, "transform(weights, weight -> weight / total)")
    return let("weights", weights, normalized)
