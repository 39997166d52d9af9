"""A text classifier that predicts a membership probability for each domain."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, lit, xxhash64

from beatbook.llm import columnar
from beatbook.llm.stages import column, select_keyed_texts

HASH_BITS = 20
NUM_EPOCHS = 6
BATCH_SIZE = 32
LEARNING_RATE = 0.5

# Two features are not hashed: the bias term, and a flag for the same token three times in a row.
_CONSTANT, _STUTTER = 0, 1


@dataclass(frozen=True)
class DomainModel:
    """Multinomial logistic regression, with one row of weights per hashed feature."""

    domains: tuple[str, ...]
    weights: np.ndarray


def train_domain_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    domains: Sequence[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    domain_column: str = "domain",
    max_examples: int = 10_000,
) -> DomainModel:
    """Train a domain classifier on at most ``max_examples`` labelled documents, sampled by hash.

    ``labels_df`` is joined to the documents by ID, and their full texts are used. Rows with a null
    ID or a domain outside ``domains`` are ignored, and IDs are deduplicated. With no training
    examples, the model predicts a uniform distribution over the domains.
    """
    domain_index = (
        array_position(lit(list(domains)), column(domain_column, "string")) - 1
    )
    sample_df = (
        labels_df.select(
            column(id_column, "bigint").alias("doc_id"), domain_index.alias("domain")
        )
        .filter("domain >= 0")
        .groupBy("doc_id")
        .agg(F.min("domain").alias("domain"))
    )
    texts_df = select_keyed_texts(docs_df, id_column, text_column).drop("text_hash")
    sample_df = sample_df.join(
        texts_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_df = sample_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    examples = (
        texts_df.join(broadcast(sample_df), "doc_id")
        .mapInArrow(
            _featurize_examples, "doc_id bigint, domain bigint, features binary"
        )
        .groupBy(xxhash64("doc_id").alias("lot"), "domain")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("lot")
    )
    features, offsets = columnar.from_binary(examples["features"], np.int32)
    weights = _fit_weights(
        features, offsets, examples["domain"].to_numpy(), len(domains)
    )
    return DomainModel(tuple(domains), weights)


def with_domain_memberships(texts_df: DataFrame, model: DomainModel) -> DataFrame:
    """Replace ``text`` with ``tokens`` (word count) and ``memberships`` (domain probabilities)."""
    broadcast_weights = texts_df.sparkSession.sparkContext.broadcast(model.weights)
    schema = f"{texts_df.drop('text').schema.toDDL()}, tokens bigint, memberships array<double>"
    return texts_df.mapInArrow(
        partial(_classify_batches, weights=broadcast_weights), schema
    )


def extract_text_features(
    tokens: columnar.TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of each text, and their offsets.

    Features are the lowercased tokens stripped of surrounding punctuation, the character classes
    of each token's last three bytes, and whether any token occurs three times in a row.
    """
    normalized = pc.ascii_lower(pc.ascii_trim(tokens.vocabulary, string.punctuation))
    row_keys = np.arange(len(tokens.offsets) - 1) << HASH_BITS
    token_row_keys = np.repeat(row_keys, np.diff(tokens.offsets))
    feature_keys = [row_keys | _CONSTANT]
    for hashes in (
        columnar.hash_strings(normalized),
        columnar.splitmix64(_encode_suffixes(tokens.vocabulary)),
    ):
        feature_keys.append(
            token_row_keys | (hashes >> (64 - HASH_BITS)).view(np.int64)[tokens.codes]
        )
    is_repeat = (tokens.codes[1:] == tokens.codes[:-1]) & (
        token_row_keys[1:] == token_row_keys[:-1]
    )
    feature_keys.append(token_row_keys[2:][is_repeat[1:] & is_repeat[:-1]] | _STUTTER)

    feature_keys = np.sort(np.concatenate(feature_keys))
    feature_keys = feature_keys[columnar.run_offsets(feature_keys)[:-1]]
    offsets = np.append(np.searchsorted(feature_keys, row_keys), len(feature_keys))
    return (feature_keys % 2**HASH_BITS).astype(np.int32), offsets


def _encode_suffixes(vocabulary: pa.Array) -> np.ndarray:
    """Pack each token's last three bytes into an integer, mapping letters and digits to classes."""
    char_classes = np.arange(256, dtype=np.uint64)
    char_classes[128:] = ord("a")
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        char_classes[list(chars.encode())] = ord(chars[0])
    data, offsets = columnar.from_binary(pc.ascii_lpad(vocabulary, 3), np.uint8)
    return sum(char_classes[data[offsets[1:] - i]] << 8 * i for i in (1, 2, 3))


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slice_batches(batches):
        features = columnar.to_binary(
            *extract_text_features(columnar.split_words(batch["text"]))
        )
        yield batch.drop_columns("text").append_column("features", features)


def _classify_batches(
    batches: Iterator[pa.RecordBatch], weights: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slice_batches(batches):
        tokens = columnar.split_words(batch["text"])
        memberships = _compute_posteriors(weights.value, *extract_text_features(tokens))
        output_batch = batch.drop_columns("text").append_column(
            "tokens", np.diff(tokens.offsets)
        )
        yield output_batch.append_column(
            "memberships", columnar.to_list_array(memberships)
        )


def _compute_posteriors(
    weights: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    logits = columnar.sum_lists(weights.take(features, axis=0), offsets)
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_weights(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, width: int
) -> np.ndarray:
    """Minimise the log loss with AdaGrad, scaling each feature's learning rate by its relevance."""
    weights = np.zeros((2**HASH_BITS, width), dtype=np.float32)
    if not len(labels):
        return weights
    lengths = np.diff(offsets)
    one_hot_labels = np.eye(width)[labels]
    priors = (one_hot_labels.sum(axis=0) + 1) / (len(labels) + width)
    weights[_CONSTANT] = np.log(priors)
    learning_rates = LEARNING_RATE * _compute_feature_relevance(
        features, offsets, labels, priors
    )
    grad_sq_sums = np.full(len(weights), 1e-2, dtype=np.float32)
    for start in [*range(0, len(labels), BATCH_SIZE)] * NUM_EPOCHS:
        batch = slice(start, start + BATCH_SIZE)
        batch_offsets = columnar.lengths_to_offsets(lengths[batch])
        batch_features = features[offsets[start] :][: batch_offsets[-1]]
        errors = (
            _compute_posteriors(weights, batch_features, batch_offsets)
            - one_hot_labels[batch]
        )
        active_ids, inverse_indices = np.unique(batch_features, return_inverse=True)
        errors = np.repeat(errors, lengths[batch], axis=0)
        gradient = np.column_stack(
            [np.bincount(inverse_indices, error) for error in errors.T]
        )
        grad_sq_sums[active_ids] += np.square(gradient).mean(axis=1)
        weights[active_ids] -= (
            gradient
            * (learning_rates[active_ids] / np.sqrt(grad_sq_sums[active_ids]))[:, None]
        )
    return weights


def _compute_feature_relevance(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Score each feature from 0 (independent of the domain) to 1 (highly discriminative)."""
    counts = np.zeros((2**HASH_BITS, len(priors)), dtype=np.float32)
    for example_features, label in zip(np.split(features, offsets[1:-1]), labels):
        counts[example_features, label] += 1
    observed_ids = np.flatnonzero(counts.any(axis=1))
    counts = counts[observed_ids]
    expected_counts = counts.sum(axis=1, keepdims=True) * priors.astype(np.float32)
    # Compute the log-likelihood ratio against the priors, then correct for multiple comparisons
    # by subtracting the maximum expected by chance across this many features.
    log_likelihood_ratio = (
        counts * np.log(np.maximum(counts, 1) / expected_counts)
    ).sum(axis=1)
    chance_threshold = np.log(len(observed_ids)) + (len(priors) - 3) / 2
    relevance = np.zeros(2**HASH_BITS, dtype=np.float32)
    relevance[observed_ids] = 1 / (1 + np.exp(chance_threshold - log_likelihood_ratio))
    relevance[_CONSTANT] = 1
    return relevance
