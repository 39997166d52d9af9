"""A byte trigram model that estimates the likelihood of a text in each language."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from beatbook.llm import columnar
from beatbook.llm.stages import column

UNDETERMINED = "und"
MAX_LANGUAGES = 400
HASH_BITS = 17
# The fraction of a text's trigrams that may be foreign to its language, e.g. in names and quotes.
FOREIGN_SHARE = 0.02

_SPACE = ord(" ")
# Keep letters and all non-ASCII bytes; treat any other byte as a word separator.
_LETTER_LOOKUP = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    dtype=np.uint32,
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed trigrams, with one row per language.

    The last language is ``und``. Its trigram distribution is uniform, so it scores highest for
    text that fits no known language.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    examples_per_language: int = 10_000,
) -> LanguageModel:
    """Train a trigram model on about ``examples_per_language`` full texts per language.

    Examples are sampled by a hash of their text and deduplicated. Rows without a text or a language
    are ignored; if no rows remain, the model contains only ``und``.
    """
    valid_df = labelled.select(
        column(text_column, "string").alias("text"),
        column(language_column, "string").alias("language"),
    ).filter(f"text IS NOT NULL AND language NOT IN ('', '{UNDETERMINED}')")
    row_counts = dict(valid_df.groupBy("language").count().take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} holds more than {MAX_LANGUAGES} languages."
        )
    languages = sorted(row_counts)
    counts = np.zeros((len(languages) + 1, 2**HASH_BITS), dtype=np.float32)
    if languages:
        lang_id = array_position(lit(languages), col("language")) - 1
        fraction = lit(
            [examples_per_language / row_counts[name] for name in languages]
        )[lang_id]
        examples = valid_df.filter(
            pmod(xxhash64("text"), lit(2**53)) < fraction * 2**53
        )
        examples = examples.select(lang_id.alias("language"), "text").distinct()
        partial_counts = examples.mapInArrow(
            _count_trigrams, "cell bigint, count bigint"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return LanguageModel((*languages, UNDETERMINED), _smooth_counts(counts))


def with_text_likelihoods(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``text_evidence``, its log likelihood in each of the model's languages.

    The result is null for a text without letters.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model.log_probabilities)
    evidence_field = StructField("text_evidence", ArrayType(DoubleType()))
    schema = StructType([*df.drop("text").schema, evidence_field])
    return df.mapInArrow(
        partial(_score_texts, log_probabilities=broadcast_model), schema
    )


def extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centred on each byte of each lowercased word, and text offsets."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    data, offsets = columnar.from_binary(padded, np.uint8)
    letters = _LETTER_LOOKUP[data]
    packed = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    letter_indices = np.flatnonzero(letters[1:-1] != _SPACE)
    hashes = packed[letter_indices] * np.uint32(0x9E3779B1) >> (32 - HASH_BITS)
    return hashes.astype(np.intp), np.searchsorted(letter_indices, offsets - 1)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slice_batches(batches):
        hashes, offsets = extract_trigrams(batch["text"])
        lang_ids = np.repeat(batch["language"].to_numpy(), np.diff(offsets))
        flat_indices, counts = np.unique(
            lang_ids << HASH_BITS | hashes, return_counts=True
        )
        yield pa.record_batch({"cell": flat_indices, "count": counts})


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing, giving unseen trigrams more mass in languages with less data."""
    totals = counts.sum(axis=1, keepdims=True)
    n_distinct = np.count_nonzero(counts, axis=1, keepdims=True).astype(np.float32)
    unseen = np.maximum((n_distinct + 1) / (n_distinct + totals + 1), FOREIGN_SHARE)
    return np.log(
        (1 - unseen) * counts / np.maximum(totals, 1) + unseen / counts.shape[1]
    )


def _score_texts(
    batches: Iterator[pa.RecordBatch], log_probabilities: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slice_batches(batches, max_bytes=columnar.SLICE_BYTES // 8):
        hashes, offsets = extract_trigrams(batch["text"])
        sums = [
            columnar.sum_lists(row[hashes], offsets) for row in log_probabilities.value
        ]
        # Each byte appears in three trigrams, which are not independent, so divide by three.
        evidence = columnar.to_list_array(np.column_stack(sums) / 3)
        evidence = pc.if_else(np.diff(offsets) > 0, evidence, None)
        yield batch.drop_columns("text").append_column("text_evidence", evidence)
