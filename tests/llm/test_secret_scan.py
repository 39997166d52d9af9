"""Tests for secret detection in plain text and nested encodings. All credentials are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib

import pytest
import zstandard

from beatbook.llm import secret_scan
from beatbook.llm.queries import secret_findings
from beatbook.llm.secret_scan import scan_text, find_secret_spans
from tests.llm.corpus import DOCUMENT_SCHEMA, with_clashing_columns, write_corpus
from tests.support import create_df, collect_sorted_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUPFORTHETEST"
DECODE_BUDGET = 10**7
ENCODERS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data),
    "unicode": lambda data: "".join(f"\\u{byte:04X}" for byte in data),
    "base64": lambda data: base64.b64encode(data).decode(),
}
COMPRESSORS = {
    "gzip": lambda data: gzip.compress(data, mtime=0),
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": zstandard.compress,
}


def test_plaintext_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_KEY",
        "ſecret",
        " = ",
        ":",
        '"',
        "0a1b2c3d",
        FAKE_ACCESS_KEY,
        "AKIA9",
        *" 😀\n",
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=25)) for _ in range(500))]
    texts.append("word " * 300_000 + FAKE_ACCESS_KEY)
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    patterns = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(span for *_, span in spans)
        counts = [
            sum(pattern_index == i for _, pattern_index, _ in spans) for i in range(3)
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    data_dir = write_corpus(
        tmp_path, documents=[(*doc, None, None, 0) for doc in enumerate(texts)]
    )
    assert collect_sorted_rows(secret_findings(spark, data_dir)) == expected


@pytest.mark.parametrize("seed", range(40))
def test_secret_in_nested_encodings_maps_to_source_span(seed):
    rng = random.Random(seed)
    data = FAKE_ACCESS_KEY.encode()
    for _ in range(rng.randint(1, 4)):
        if rng.random() < 0.4:
            data = rng.choice(list(COMPRESSORS.values()))(data)
        data = rng.choice(list(ENCODERS.values()))(data).encode()
    spans = scan_text(f"é😀 see {data.decode()} and more", DECODE_BUDGET)
    assert ("access", 7, 7 + len(data)) in [span[:3] for span in spans]


@pytest.mark.parametrize(
    "before, hidden, after, kind, encodings",
    [
        ("a?", "password%3Dmade%2Fup%2Fvalue", "&b=1", "assign", "url"),
        ("x\n", "token&#61;&quot;madeup&#x41;value1", "&quot;", "assign", "unicode"),
        (r"{\"", r"secret\": \"madeupvalue12", r"\"}", "assign", "unicode"),
        (
            "key ",
            "ＡＫ\N{ZERO WIDTH SPACE}IA" + FAKE_ACCESS_KEY[4:],
            ".",
            "access",
            "unicode",
        ),
        ("", "%2541" + FAKE_ACCESS_KEY[1:], "", "access", "url url"),
        ("q=", "password+%3D+made+up+value", "&b=1", "assign", "url"),
        ("key ", r"\u{41}" + FAKE_ACCESS_KEY[1:], ".", "access", "unicode"),
    ],
)
def test_span_covers_only_escaped_match(before, hidden, after, kind, encodings):
    expected_span = (kind, len(before), len(before + hidden), encodings)
    assert scan_text(before + hidden + after, DECODE_BUDGET) == [expected_span]


@pytest.mark.parametrize("charset", ["utf-8", "utf-16-le"])
def test_span_in_line_wrapped_base64_covers_only_secret(charset):
    payload = ("é filler " * 30 + FAKE_ACCESS_KEY + " filler" * 30).encode(charset)
    text = "path/" + base64.encodebytes(payload).decode()
    [(kind, start, end, _)] = scan_text(text, DECODE_BUDGET)
    assert kind == "access" and end - start < 1.5 * len(FAKE_ACCESS_KEY.encode(charset))
    assert (
        scan_text(text[:start] + "A" * (end - start) + text[end:], DECODE_BUDGET) == []
    )


@pytest.mark.parametrize("line_end", ["\r\n", "\n    ", "\n\t", r"\n", r"\r\n"])
def test_detects_secret_across_indented_or_escaped_base64_lines(line_end):
    text = (
        base64.encodebytes(f"{'x' * 45} {FAKE_ACCESS_KEY} end".encode())
        .decode()
        .replace("\n", line_end)
    )
    [(kind, start, end, _)] = scan_text(text, DECODE_BUDGET)
    assert kind == "access" and line_end in text[start:end]


def find_access_key_encodings(data: bytes) -> list[str]:
    spans = scan_text(base64.b64encode(data).decode(), DECODE_BUDGET)
    return [encodings for kind, _, _, encodings in spans if kind == "access"]


def test_detects_secret_in_raw_deflate_stream():
    compressed = zlib.compress(
        f"some text, some text and {FAKE_ACCESS_KEY}".encode(), wbits=-zlib.MAX_WBITS
    )
    assert find_access_key_encodings(compressed) == ["base64 deflate"]


@pytest.mark.parametrize("name", COMPRESSORS)
def test_detects_secret_across_concatenated_stream_members(name):
    parts = [*["filler "] * 50, FAKE_ACCESS_KEY[:9], "", FAKE_ACCESS_KEY[9:]]
    members = {part: COMPRESSORS[name](part.encode()) for part in set(parts)}
    assert find_access_key_encodings(b"".join(members[part] for part in parts)) == [
        f"base64 {name}"
    ]


@pytest.mark.parametrize("name", ["gzip", "zlib", "bzip2", "xz"])
def test_detects_secret_despite_truncated_or_corrupt_trailer(name):
    # The streams are corrupted on purpose.
    compressed = COMPRESSORS[name](f"{'filler ' * 30}{FAKE_ACCESS_KEY} end".encode())
    for corrupted in (compressed[:-3], compressed[:-3] + b"\xff" * 3):
        assert f"base64 {name}" in find_access_key_encodings(corrupted)


def test_random_bytes_produce_no_false_positives():
    rng = random.Random(0)
    payloads = (
        base64.b64encode(rng.randbytes(rng.randint(15, 3000))) for _ in range(500)
    )
    assert scan_text(b" ".join(payloads).decode(), DECODE_BUDGET) == []


def test_compression_quine_is_scanned_once(monkeypatch):
    monkeypatch.setattr(
        secret_scan, "_decompress", lambda _, stream, limit: (bytes(stream), 0)
    )
    text = base64.b64encode(b"\x1f\x8b\x08 stands in for a quine").decode()
    assert scan_text(text, DECODE_BUDGET) == []


def test_reports_decompression_bomb_and_still_detects_other_secrets(spark):
    bomb = base64.b64encode(bz2.compress(b" " * 3_000_000)).decode()
    encoded_key = ENCODERS["url"](FAKE_ACCESS_KEY.encode())
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [(1, f"{bomb} {encoded_key}"), (None, None)]
    )
    spans_df = with_clashing_columns(docs_df).select(
        find_secret_spans("text", spare_characters=10**5)
    )
    end = len(bomb) + 1 + len(encoded_key)
    assert collect_sorted_rows(spans_df) == [
        ([],),
        (
            [
                ("unscanned", 0, len(bomb), "base64 bzip2"),
                ("access", len(bomb) + 1, end, "url"),
            ],
        ),
    ]
