"""Find credentials in text, including inside nested layers of encoding and compression."""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# Secret kind -> (pattern whose only capture group is the secret, minimum secret length).
DETECTORS = {
    "assign": (
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        12,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]{16,})"), 16),
}
# Kind reported for encoded text that expands beyond the budget and so may still contain secrets.
UNSCANNED = "unscanned"
SECRET_KINDS = (*DETECTORS, UNSCANNED)

MAX_EXPANSION_RATIO = 16
EXTRA_CHARACTER_BUDGET = 2**23

_SPAN_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, encodings: string>>"
)
_SPAN_FIELDS = {
    "kind": "string",
    "start": "int64",
    "end": "int64",
    "encodings": "string",
}

_BASE64_DIGIT = "[A-Za-z0-9+/_-]"
# Form encoding writes a space as "+", which only matters next to an escaped colon or equals sign.
_URL_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\+(?:(?=\+{0,15}%3[ADad])|(?<=%3[ADad]\+))")
# Matches source code and markup escapes, an escaped newline after a full line of base64, invisible
# characters and full-width forms of ASCII.
_UNICODE_ESCAPE = re.compile(
    r"""\\x[0-9A-Fa-f]{2}|[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\["'/]"""
    r"|\\u\{[0-9A-Fa-f]{1,5}\}"
    "|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|quot|apos|amp|equals|colon);"
    rf"|\\(?<={_BASE64_DIGIT}{{60}}\\)(?:r\\)?n"
    r"|[\0\xad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
)
_ESCAPED_WHITESPACE = {"+": " ", r"\n": "\n", r"\r\n": "\n"}
# A base64 run long enough to contain a secret. A full-length line may wrap onto the next one.
_BASE64_RUN = re.compile(
    rf"{_BASE64_DIGIT}{{20,}}(?:(?<={_BASE64_DIGIT}{{60}})\r?\n[ \t]*{_BASE64_DIGIT}+)*={{0,2}}"
)
_READABLE_TEXT_PATTERN = re.compile(rb"(?:[ -~]\0?|[\xe0-\xef][\x80-\xbf]{2}){12}")
# Magic bytes of each compression format.
_COMPRESSION_MAGIC_PATTERN = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9](?:1AY|\x17rE))"
    rb"|(?P<xz>\xfd7zXZ\0)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "deflate": lambda: zlib.decompressobj(-zlib.MAX_WBITS),
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=2**27),
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
_DECOMPRESSION_ERRORS = (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError)
# zstd accepts no output limit, but a chunk of this size cannot expand to much more than 8 MB.
_DECOMPRESSION_CHUNK_BYTES = 256


def find_secret_spans(
    text: Column | str,
    max_expansion_ratio: int = MAX_EXPANSION_RATIO,
    spare_characters: int = EXTRA_CHARACTER_BUDGET,
) -> Column:
    """Return each text's secrets as an array of ``kind``, ``start``, ``end``, ``encodings``.

    A span covers the full match, so an assignment's span includes the key name. Offsets are 0-based
    code point positions in the original text, end exclusive; for an encoded match they cover the
    encoded characters. ``encodings`` lists the layers, outermost first, and is empty for a
    plaintext match. Spans are deduplicated and sorted by start, kind and end.

    The decoding budget per text is ``max_expansion_ratio`` times its length plus
    ``spare_characters``. Anything that exceeds it, such as a decompression bomb, is reported as an
    ``unscanned`` span. A corrupt or truncated stream is scanned as far as it can be read. A null or
    empty text has no spans. Rows are scanned independently, with no shuffle.
    """

    @arrow_udf(_SPAN_TYPE)
    def scan_texts(texts: pa.Array) -> pa.Array:
        spans_per_text = []
        for value in texts.cast(pa.large_binary()).fill_null(b""):
            row_text = value.as_py().decode(errors="replace")
            spans_per_text.append(
                scan_text(
                    row_text, max_expansion_ratio * len(row_text) + spare_characters
                )
            )
        return pa.array(spans_per_text, pa.list_(pa.struct(_SPAN_FIELDS)))

    return scan_texts((col(text) if isinstance(text, str) else text).cast("string"))


def scan_text(text: str, budget: int) -> list[tuple[str, int, int, str]]:
    """Scan a text and its decoded layers breadth-first, skipping duplicates at the same span."""
    spans, max_ends, seen = {}, {}, set()
    queue = deque([_Layer(text)])
    while queue:
        layer = queue.popleft()
        for kind, (pattern, min_length) in DETECTORS.items():
            for match in pattern.finditer(layer.text):
                start, end = layer.source_span(*match.span())
                # Record an alternative decoding only if it reveals more of the secret.
                if len(match[1]) >= min_length and end > max_ends.get((kind, start), 0):
                    max_ends[kind, start] = end
                    spans[kind, start, end] = layer.encodings
        for child in _decode_layer(layer, lambda: budget):
            source_span = child.source_span(0, len(child.text))
            dedup_key = source_span, xxhash.xxh3_128_digest(
                child.text.encode(errors="surrogatepass")
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(child.text) > budget:
                spans.setdefault((UNSCANNED, *source_span), child.encodings)
                # Halving caps the total cost of many bombs at that of two; small layers still fit.
                budget //= 2
            else:
                budget -= len(child.text)
                queue.append(child)
    sorted_spans = sorted(
        spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]), span[2])
    )
    return [(*span, spans[span]) for span in sorted_spans]


@dataclass(frozen=True)
class _Layer:
    """Decoded text (or bytes as Latin-1), with each character's range in the original text."""

    text: str
    encodings: str = ""
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start]), int(self.ends[end - 1])

    def decoded(self, encoding: str, text: str, starts, ends) -> "_Layer":
        """Build a child layer from ranges in this layer: one per character, or one for all."""
        starts, ends = np.asarray(starts, np.int32), np.asarray(ends, np.int32)
        if self.starts is not None:
            starts, ends = self.starts[starts], self.ends[ends - 1]
        starts, ends = (
            np.broadcast_to(offsets, len(text)) for offsets in (starts, ends)
        )
        return _Layer(text, f"{self.encodings} {encoding}".strip(), starts, ends)


def _decode_layer(layer: _Layer, get_budget: Callable[[], int]) -> Iterator[_Layer]:
    decodings = [
        _unescape_lines(layer, "url", _URL_ESCAPE),
        _unescape_lines(layer, "unicode", _UNICODE_ESCAPE),
        _decode_base64_payloads(layer),
    ]
    if layer.encodings:
        data = layer.text.encode("latin-1", errors="replace")
        decodings += [
            _decompress_streams(layer, data, get_budget),
            _decode_utf8(layer, data),
        ]
    return (child for decoding in decodings for child in decoding if child.text)


def _unescape_lines(
    layer: _Layer, encoding: str, escape: re.Pattern
) -> Iterator[_Layer]:
    """Unescape each line that contains escapes, yielding it whole so keys stay next to values."""
    text, line_end = layer.text, 0
    while first_match := escape.search(text, line_end):
        line_start = text.rfind("\n", 0, first_match.start()) + 1
        line_end = text.find("\n", first_match.end()) + 1 or len(text)
        widths = np.ones(line_end - line_start, dtype=np.int8)
        parts, cursor = [], line_start
        for match in escape.finditer(text, line_start, line_end):
            character = _unescape(match[0])
            parts += [text[cursor : match.start()], character]
            cursor = match.end()
            widths[match.start() - line_start : cursor - line_start] = 0
            widths[match.start() - line_start] = len(match[0]) * len(character)
        parts.append(text[cursor:line_end])
        starts = np.flatnonzero(widths) + line_start
        yield layer.decoded(
            encoding, "".join(parts), starts, starts + widths[widths > 0]
        )


def _unescape(escape: str) -> str:
    """Decode one escape sequence, returning an empty string for a literal invisible character."""
    if escape in _ESCAPED_WHITESPACE:
        return _ESCAPED_WHITESPACE[escape]
    if len(escape) == 1:
        return unicodedata.normalize("NFKC", escape) if escape.isprintable() else ""
    if len(escape) == 2:
        return escape[1]
    if escape[0] == "&":
        return html.unescape(escape)
    return chr(int(escape.strip("\\%xuU{}"), 16))


def _decode_base64_payloads(layer: _Layer) -> Iterator[_Layer]:
    """Decode each base64 run at all four alignments and yield readable or compressed payloads."""
    for match in _BASE64_RUN.finditer(layer.text):
        digits = "".join(match[0].rstrip("=").split())
        for offset in range(4):
            num_bytes = (len(digits) - offset) * 3 // 4
            padded = digits[offset:] + "A" * ((offset - len(digits)) % 4)
            data = base64.urlsafe_b64decode(padded)[:num_bytes]
            is_compressed = (
                _COMPRESSION_MAGIC_PATTERN.search(data)
                or offset == 0
                and _is_raw_deflate(data)
            )
            if is_compressed or _READABLE_TEXT_PATTERN.search(data):
                is_digit = np.frombuffer(match[0].encode(), np.uint8) > ord(" ")
                positions = match.start() + np.flatnonzero(is_digit)[offset:]
                bit_offsets = 8 * np.arange(len(data))
                starts = positions[bit_offsets // 6]
                ends = positions[(bit_offsets + 7) // 6] + 1
                ends[-1] = match.end()
                yield layer.decoded("base64", data.decode("latin-1"), starts, ends)


def _is_raw_deflate(data: bytes) -> bool:
    """Detect raw deflate, which has no magic bytes, by checking if a prefix inflates to text."""
    try:
        return bool(
            _READABLE_TEXT_PATTERN.search(
                _DECOMPRESSORS["deflate"]().decompress(data[:1024], 256)
            )
        )
    except zlib.error:
        return False


def _decompress_streams(
    layer: _Layer, data: bytes, get_budget: Callable[[], int]
) -> Iterator[_Layer]:
    """Decompress each embedded stream, stopping as soon as its output exceeds the budget.

    Consecutive members of the same format are concatenated, since a secret may span them.
    """
    formats = {0: "deflate"} if _is_raw_deflate(data) else {}
    formats |= {
        match.start(): match.lastgroup
        for match in _COMPRESSION_MAGIC_PATTERN.finditer(data)
    }
    for start, format_name in list(formats.items()):
        output = bytearray()
        end = start
        limit = get_budget() + 1
        while formats.get(end) == format_name and len(output) < limit:
            del formats[end]
            member, unused_bytes = _decompress(
                format_name, memoryview(data)[end:], limit - len(output)
            )
            output += member
            end = len(data) - unused_bytes
        if output:
            yield layer.decoded(format_name, output.decode("latin-1"), start, end)


def _decompress(
    format_name: str,
    stream: memoryview,
    limit: int,
    step: int = _DECOMPRESSION_CHUNK_BYTES,
) -> tuple[bytes, int]:
    """Return up to ``limit`` decompressed bytes of one member and the count of unused input bytes.

    A corrupt member is retried byte by byte to recover everything before the corruption.
    """
    decompressor = _DECOMPRESSORS[format_name]()
    output = bytearray()
    bytes_read = 0
    try:
        while not decompressor.eof and bytes_read < len(stream) and len(output) < limit:
            chunk = stream[bytes_read : bytes_read + step]
            max_length_args = () if format_name == "zstd" else (limit - len(output),)
            output += decompressor.decompress(chunk, *max_length_args)
            bytes_read += len(chunk)
    except _DECOMPRESSION_ERRORS:
        if step > 1:
            return _decompress(format_name, stream, limit, step=1)
        return output, len(stream) - bytes_read
    if len(output) >= limit:
        return output[:limit], 0
    return output, len(stream) - bytes_read + len(decompressor.unused_data)


def _decode_utf8(layer: _Layer, data: bytes) -> Iterator[_Layer]:
    """Yield the layer decoded as UTF-8 if it contains any multi-byte sequences."""
    text = data.decode(errors="surrogateescape")
    if len(text) < len(data):
        code_points = np.frombuffer(text.encode("utf-32-le", errors="replace"), "<u4")
        widths = np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, side="right")
        ends = np.cumsum(widths)
        yield layer.decoded("utf-8", text, ends - widths, ends)
