"""Tests for tokenization against the reference tokenizer and packing against naive best fit."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from beatbook.llm.packing import pack_pieces, plan_slots
from beatbook.llm.tokens import ID_TYPE, Encoder, tokenize_into_pieces
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, with_clashing_columns
from tests.support import create_df, collect_sorted_rows

# Synthetic fragments that a word-by-word encoder could tokenize incorrectly.
FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\0~.'Σİ😀",
    "'s",
    "The",
    "12",
    "<|endoftext|>",
]
FRAGMENTS += ["\N{EM SPACE}", "\N{COMBINING ACUTE ACCENT}"]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Pack with best-fit decreasing and return the sequences' remaining capacities, ascending."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return sorted(remaining_capacities)


def get_remaining_capacities(
    placements: list[tuple[int, int, int]], capacity: int
) -> list[int]:
    """Assert (sequence, offset, length) placements are contiguous; return sorted capacity left."""
    used_tokens = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == used_tokens[sequence_id]
        used_tokens[sequence_id] += length
    return sorted(capacity - num_tokens for num_tokens in used_tokens.values())


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_full_text_tokenization(name, by_word):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(f"{name}.json"))
    encoder = Encoder(tokenizer, remembered_words=50)
    assert encoder.by_word == by_word
    for fragments in (
        FRAGMENTS,
        [fragment for fragment in FRAGMENTS if fragment != "~"],
    ) * 3:
        texts = [None, "", *("".join(rng.choices(fragments, k=30)) for _ in range(100))]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


def test_pieces_match_chunked_document_tokens(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    docs = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (None, "no id"),
        (5, "x"),
        (5, "x"),
    ]
    docs.append((6, generate_text(rng, 40_000)))
    expected = Counter()
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), 64)):
            piece = np.array(token_ids[start : start + 64], ID_TYPE)
            expected[doc_id, piece_index, start, len(piece), piece.tobytes()] += 1
    docs_df = with_clashing_columns(create_df(spark, DOCUMENT_SCHEMA, docs))
    assert (
        Counter(
            collect_sorted_rows(
                tokenize_into_pieces(docs_df, get_tokenizer_path(), max_length=64)
            )
        )
        == expected
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            slots.first_sequence + slot_index // slots.per_sequence,
            slots.first_offset + slot_index % slots.per_sequence * slots.length,
            slots.length,
        )
        for slots in plan_slots(histogram, 30)
        for slot_index in range(slots.end_rank - slots.first_rank)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert get_remaining_capacities(placements, 30) == best_fit_decreasing(
        list(Counter(histogram).elements()), 30
    )


def test_assigns_unique_slots_when_equal_length_pieces_are_ranked_across_tasks(spark):
    rng = random.Random(2)
    pieces = [(piece_id, rng.randint(1, 100)) for piece_id in range(600)] + [
        (None, 33)
    ] * 300
    pieces_df = with_clashing_columns(
        create_df(spark, "id int, size int", [*pieces, (-1, None), (-2, 0)])
    )
    packed_df = pack_pieces(pieces_df, 100, length_column="size", pieces_per_task=20)
    assert packed_df.columns == [
        *pieces_df.drop("offset").columns,
        "sequence_id",
        "offset",
    ]

    placements = collect_sorted_rows(packed_df, "sequence_id", "offset", "size", "id")
    assert placements[:2] == [(None, None, None, -1), (None, None, 0, -2)]
    assert Counter(
        (piece_id, size) for *_, size, piece_id in placements[2:]
    ) == Counter(pieces)
    expected = best_fit_decreasing([size for _, size in pieces], 100)
    assert (
        get_remaining_capacities([row[:3] for row in placements[2:]], 100) == expected
    )


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="longer than a sequence"):
        pack_pieces(create_df(spark, "length int", [(11,)]), capacity=10)
