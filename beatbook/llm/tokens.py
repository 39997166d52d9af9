"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from beatbook.llm import columnar
from beatbook.llm.stages import select_keyed_texts

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 1_000_000

_SLICE_BYTES = 5 * 2**20
_WORDS_PER_CALL = 200
_SEPARATOR = "~"
_PROBE_TEXT = " It's a probe,\t of\r\n\x0b\x0c  2 lines . "


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    Each text is tokenized in full, without added special tokens, and ``end_id`` is appended. Only
    documents longer than ``max_length`` tokens are split, and only the last piece may be shorter.
    ``start`` is the token offset in the document; ``ids`` holds little-endian 32-bit integers.

    A null text is treated as empty and yields a piece with only ``end_id``. Rows are processed
    independently, so document ids may be null or duplicated. Other columns are ignored. The
    tokenizer file is only read on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    tokenize = partial(
        _tokenize_batches,
        shared=tokenizer_broadcast,
        max_length=max_length,
        end_id=end_id,
    )
    return (
        select_keyed_texts(docs, id_column, text_column)
        .drop("text_hash")
        .mapInArrow(tokenize, PIECE_SCHEMA)
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, max_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slice_batches(batches, max_bytes=_SLICE_BYTES):
        ids, offsets = _get_worker_encoder(shared).encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // max_length)
        row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = columnar.concat_ranges(np.zeros_like(doc_lengths), piece_counts)
        piece_lengths = np.minimum(
            max_length, doc_lengths[row_indices] - piece_indices * max_length
        )
        ids_with_eos = np.insert(ids, offsets[1:], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_length,
                "length": piece_lengths,
                "ids": columnar.to_binary(
                    ids_with_eos, columnar.lengths_to_offsets(piece_lengths)
                ),
            }
        )


def _get_worker_encoder(shared: Broadcast) -> "Encoder":
    """Return the worker's encoder, kept on the broadcast value to reuse its cache across tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(
            Tokenizer.from_str(shared.value["definition"])
        )
    return shared.value["encoder"]


class Encoder:
    """Encodes texts as token ids, caching them per word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer: Tokenizer, remembered_words: int = WORD_CACHE_SIZE):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.tokenizer = tokenizer
        self.remembered_words = remembered_words
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.binary())
        self.separator = self._ids(_SEPARATOR)
        per_word_ids = np.concatenate([self._ids(word) for word in _PROBE_TEXT.split()])
        self.by_word = len(self.separator) == 1 and np.array_equal(
            self._ids(_PROBE_TEXT), per_word_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        if not self.by_word:
            encoded = [self._ids(text or "").tobytes() for text in texts.to_pylist()]
            return columnar.from_binary(pa.array(encoded, pa.large_binary()), ID_TYPE)
        words = columnar.split_words(texts)
        cache_indices = self._look_up(words.vocabulary.cast(pa.string()))
        ids, starts = columnar.from_binary(
            self.known_ids.take(cache_indices).take(words.codes), ID_TYPE
        )
        return ids, starts[words.offsets]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self.known_words) > self.remembered_words:
            # Evict the newest entries, since frequent words tend to be cached first.
            retained = slice(self.remembered_words // 2)
            self.known_words, self.known_ids = (
                self.known_words[retained],
                self.known_ids[retained],
            )
        word_indices = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_words) + np.arange(
            len(new_words)
        )

        texts = new_words.to_numpy(zero_copy_only=False)
        starts = range(0, len(new_words), _WORDS_PER_CALL)
        encoded = [
            self._encode_words(texts[start : start + _WORDS_PER_CALL])
            for start in starts
        ]
        self.known_words = pa.concat_arrays([self.known_words, new_words])
        self.known_ids = pa.concat_arrays([self.known_ids, *encoded])
        return cache_indices

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        """Encode the words in one call, or individually if any of them yields the separator id."""
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        separator_indices = np.flatnonzero(ids == self.separator[0])
        if len(separator_indices) != len(words) - 1:
            return pa.array([self._ids(word).tobytes() for word in words])
        lengths = np.diff(separator_indices, prepend=-1, append=len(ids)) - 1
        return columnar.to_binary(
            np.delete(ids, separator_indices), columnar.lengths_to_offsets(lengths)
        )

    def _ids(self, text: str) -> np.ndarray:
        [encoded] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, dtype=ID_TYPE)
