"""Replace PII with keyed, format-preserving pseudonyms using only Spark SQL.

Each value is parsed into *fields*, each a number within a range. A Feistel network permutes them:
every round shifts half of the fields, within their ranges, by a keyed hash of the other half
(Bellare, Ristenpart, Rogaway and Stegers, "Format-preserving encryption", 2009). The mapping is
therefore consistent across documents and collision-free, and needs no lookup table.
"""

import hashlib
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from beatbook.functions import let, quoted

FEISTEL_ROUNDS = 10
MIN_DATE = "DATE'1900-01-01'"
# Day offsets are permuted as two fields of these sizes, covering MIN_DATE to 2100-01-01.
DAY_FIELDS = (150, 487)
MONTHS = "January February March April May June July August September October November December"

# Maps a SQL expression for an array of fields to one for the array of their permuted numbers.
PermuteFunction = Callable[[str], str]

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MONTH = f"(?:{'|'.join(MONTHS.split())})"
_SHORT_MONTH = f"(?:{'|'.join(month[:3] for month in MONTHS.split())})"
_UNAMBIGUOUS_DAY = r"(?:1[3-9]|2\d|3[01])"
_YEAR = r"(?:19\d\d|20\d\d|2100)"
_HEX = "[0-9A-Fa-f]"
_IPV6_GROUP = f"(?::{_HEX}{{1,4}})"
# The first group of a global or private IPv6 address, and of a link-local address.
_IPV6_ROUTED_PREFIX = f"(?:[23]{_HEX}{{3}}|[Ff][CDcd]{_HEX}{{2}})"
_IPV6_LINK_LOCAL_PREFIX = "[Ff][Ee]80"
# About 60% of dates fall after the 12th of the month, so cycle walking ends well within this limit.
_MAX_CYCLE_WALK_STEPS = 64
# A match must not be part of a word or of a longer number such as 1.2.3.4.5. The only exception is
# the T separator before a time of day.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d[.-](?=\d))"
_RIGHT_BOUNDARY = r"(?:(?=T\d)|(?![A-Za-z0-9]|(?<=\d)[.-]\d))"


class PiiFormat(NamedTuple):
    """A PII regex and a SQL builder for the pseudonym of ``value`` (null if it is invalid)."""

    kind: str
    pattern: str
    pseudonym: Callable[[PermuteFunction], str]


def pseudonymize(
    text_column: str,
    key: str,
    kinds: Sequence[str] | None = None,
    reverse: bool = False,
) -> Column:
    """Pseudonymize all valid values of the given ``kinds`` (default ``PII_KINDS``) in the text.

    Separators and lengths are preserved, and pseudonyms remain valid: cards pass the Luhn check,
    account numbers pass the IBAN check, and dates exist. Only unpadded dates and dates with a month
    name can change length. Email addresses are lowercased, and hexadecimal addresses use one case.
    Dates with slashes are parsed month first unless they can only be day first. Numbers that fail
    their checksum are left unchanged. With ``reverse``, the same key restores the original values.

    Nulls and text without PII pass through unchanged. Each row is processed independently,
    regardless of length, with no shuffle. A digest of the key appears in the query plan, so
    plans and event logs must be kept as secret as the key.
    """
    if not key:
        raise ValueError("Pseudonyms need a secret key.")
    digest = hashlib.sha256(key.encode()).hexdigest()
    formats = _select_formats(kinds)
    when_clauses = " ".join(
        rf"WHEN value RLIKE r'\A(?:{fmt.pattern})\z' "
        f"THEN {fmt.pseudonym(partial(_feistel_permute, secret=f'{digest}:{fmt.kind}', reverse=reverse))}"
        for fmt in formats
    )
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"
    pseudonyms = f"transform(found, value -> coalesce(CASE {when_clauses} END, value))"
    replace_expr = (
        f"IF(size(found) = 0, whole, {_replace_matches('whole', pattern, pseudonyms)})"
    )
    pseudonymized = let(
        "found", f"regexp_extract_all(whole, r'{pattern}', 0)", replace_expr
    )
    text = f"string({quoted(text_column)})"
    return expr(
        let(
            "whole", text, f"IF(whole RLIKE '[0-9@]|:[A-Fa-f]', {pseudonymized}, whole)"
        )
    )


def _select_formats(kinds: Sequence[str] | None) -> list[PiiFormat]:
    if kinds is not None and not set() < set(kinds) <= set(PII_KINDS):
        raise ValueError(f"Choose kinds from {', '.join(PII_KINDS)}.")
    return [fmt for fmt in PII_FORMATS if kinds is None or fmt.kind in kinds]


def _feistel_field(number: str, low: int | str, size: int | str) -> str:
    return f"named_struct('number', int({number}), 'low', {low}, 'size', {size})"


def _feistel_permute(fields: str, secret: str, reverse: bool) -> str:
    """Build SQL for a Feistel network that alternately shifts the even- and odd-indexed fields."""
    rounds = (
        f"sequence({FEISTEL_ROUNDS}, 1)"
        if reverse
        else f"sequence(1, {FEISTEL_ROUNDS})"
    )
    fixed_half = (
        "array_join(filter(numbers, (number, place) -> place % 2 != turn % 2), ',')"
    )
    round_hash = (
        f"sha2(concat_ws(':', '{secret}', size(fields), turn, {fixed_half}), 256)"
    )
    low = "fields[place].low"
    size = "fields[place].size"
    shift = f"{'-' if reverse else '+'} pmod(xxhash64(stream, place), {size})"
    shifted = f"IF(place % 2 = turn % 2, int({low} + pmod(number - {low} {shift}, {size})), number)"
    round_expr = let(
        "stream", round_hash, f"transform(numbers, (number, place) -> {shifted})"
    )
    return let(
        "fields",
        fields,
        f"aggregate({rounds}, fields.number, (numbers, turn) -> {round_expr})",
    )


def _replace_matches(text: str, pattern: str, replacements: str) -> str:
    """Build SQL that replaces the matches of a pattern, in order, with the elements of an array."""
    segments = f"split({text}, r'{pattern}', -1)"
    interleaved = (
        f"zip_with({segments}, {replacements}, (gap, new) -> concat_ws('', gap, new))"
    )
    return f"array_join({interleaved}, '')"


def _replace_symbols(char_class: str, replacement_expr: str) -> str:
    """Build SQL that replaces the ``char_class`` characters of ``value``.

    ``replacement_expr`` can refer to the original characters, without separators, as ``plain``.
    """
    stripped = f"regexp_replace(value, '[^{char_class}]', '')"
    return _replace_matches(
        "value",
        f"[{char_class}]",
        f"split({let('plain', stripped, replacement_expr)}, '')",
    )


def _permute_text(text: str, permute: PermuteFunction) -> str:
    """Build SQL that maps digits to digits and letters to letters of the same case."""
    low = "CASE WHEN symbol >= 'a' THEN 97 WHEN symbol >= 'A' THEN 65 ELSE 48 END"
    field = _feistel_field("ascii(symbol)", low, "IF(symbol >= 'A', 26, 10)")
    codes = permute(f"transform(split({text}, ''), symbol -> {field})")
    return f"array_join(transform({codes}, code -> char(code)), '')"


def _pseudonymize_email(permute: PermuteFunction) -> str:
    """Permute an email address, preserving its top-level domain."""
    tld_length = "length(substring_index(value, '.', -1))"
    permuted = _permute_text(
        f"lower(left(plain, length(plain) - {tld_length}))", permute
    )
    return _replace_symbols(
        "A-Za-z0-9", f"{permuted} || lower(right(plain, {tld_length}))"
    )


def _pseudonymize_card(permute: PermuteFunction) -> str:
    """Permute a card number, keeping the leading industry digit and recomputing the check digit."""

    def luhn_sum(digits: str) -> str:
        digit = "IF(place % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit) DIV 5)"
        terms = f"transform(split(reverse({digits}), ''), (digit, place) -> {digit})"
        return f"aggregate({terms}, 0L, (total, term) -> total + term)"

    body = f"left(plain, 1) || {_permute_text('substr(plain, 2, length(plain) - 2)', permute)}"
    with_check_digit = let("body", body, f"body || pmod(-{luhn_sum('body || 0')}, 10)")
    return _replace_symbols(
        "0-9", f"IF({luhn_sum('plain')} % 10 = 0, {with_check_digit}, NULL)"
    )


def _pseudonymize_iban(permute: PermuteFunction) -> str:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""

    def mod97(chars: str) -> str:
        step = "(total * IF(symbol < 'A', 10, 100) + int(conv(symbol, 36, 10))) % 97"
        return f"aggregate(split({chars}, ''), 0, (total, symbol) -> {step})"

    check_digits = f"lpad(98 - {mod97('account || left(plain, 2) || 0 || 0')}, 2, '0')"
    account = _permute_text("substr(plain, 5)", permute)
    with_check_digits = let(
        "account", account, f"left(plain, 2) || {check_digits} || account"
    )
    is_valid = f"{mod97('substr(plain, 5) || left(plain, 4)')} = 1"
    return _replace_symbols("A-Z0-9", f"IF({is_valid}, {with_check_digits}, NULL)")


def _pseudonymize_us_phone(permute: PermuteFunction) -> str:
    """Permute a US phone number, keeping assignable area codes (200-999) within that range."""
    area_code = "int(substr(plain, -10, 3))"
    area = _feistel_field(
        area_code, f"IF({area_code} < 200, 0, 200)", f"IF({area_code} < 200, 200, 800)"
    )
    exchange = _feistel_field("substr(plain, -7, 3)", 0, 1000)
    line = _feistel_field("right(plain, 4)", 0, 10_000)
    formatted = "left(plain, length(plain) - 10) || format_string('%03d%03d%04d', n[0], n[2], n[1])"
    return _replace_symbols(
        "0-9", let("n", permute(f"array({area}, {line}, {exchange})"), formatted)
    )


def _pseudonymize_international_phone(permute: PermuteFunction) -> str:
    """Permute a phone number, preserving the first three digits, which contain the country code."""
    return _replace_symbols(
        "0-9", f"left(plain, 3) || {_permute_text('substr(plain, 4)', permute)}"
    )


def _pseudonymize_ssn(permute: PermuteFunction) -> str:
    """Permute an SSN within the valid ranges: area 001-899 except 666, nonzero group and serial."""
    area = _feistel_field("int(left(plain, 3)) - int(plain >= '667')", 1, 898)
    group = _feistel_field("substr(plain, 4, 2)", 1, 99)
    serial = _feistel_field("right(plain, 4)", 1, 9999)
    formatted = "format_string('%03d%02d%04d', n[0] + int(n[0] >= 666), n[2], n[1])"
    return _replace_symbols(
        "0-9", let("n", permute(f"array({area}, {serial}, {group})"), formatted)
    )


def _pseudonymize_ipv4(permute: PermuteFunction) -> str:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    low, size = (
        f"array{values}[length(octet) - 1]" for values in ((0, 10, 100), (10, 90, 156))
    )
    fields = (
        f"transform(split(value, '[.]'), octet -> {_feistel_field('octet', low, size)})"
    )
    return f"array_join({permute(fields)}, '.')"


def _replace_hex_symbols(pattern: str, numbers: str) -> str:
    """Build SQL that replaces matches of ``pattern`` in ``value`` with ``numbers`` as hex digits.

    Only the suffix from the first colon on is rewritten; ``numbers`` can refer to it as ``rest``.
    """
    digit = "IF(value = lower(value), lower(hex(digit)), hex(digit))"
    replace_expr = _replace_matches(
        "rest", pattern, f"transform({numbers}, digit -> {digit})"
    )
    suffix = let("rest", "substr(value, instr(value, ':'))", replace_expr)
    return f"substring_index(value, ':', 1) || {suffix}"


def _pseudonymize_ipv6(permute: PermuteFunction) -> str:
    """Permute an IPv6 address, preserving the first group and all leading zeros.

    Compressed and expanded forms of an address therefore map to the same address.
    """
    field = _feistel_field("conv(symbol, 16, 10)", "int(at = 0)", "16 - int(at = 0)")
    groups = f"regexp_extract_all(rest, '[1-9A-Fa-f]{_HEX}*', 0)"
    fields = f"transform({groups}, part -> transform(split(part, ''), (symbol, at) -> {field}))"
    significant_digit = "[1-9A-Fa-f]|(?<=[1-9A-Fa-f]0{0,2})0"
    return _replace_hex_symbols(significant_digit, permute(f"flatten({fields})"))


def _pseudonymize_mac_address(permute: PermuteFunction) -> str:
    """Permute a MAC address, preserving the first octet, which contains the flag bits."""
    field = _feistel_field("conv(symbol, 16, 10)", 0, 16)
    fields = f"transform(split(replace(rest, ':'), ''), symbol -> {field})"
    return _replace_hex_symbols(_HEX, permute(fields))


def _make_date_pseudonymizer(
    date_format: str, after_day: int = 0
) -> Callable[[PermuteFunction], str]:
    """Return a SQL builder that maps a date to another date in the same format.

    Some formats are only recognisable when the day of the month exceeds ``after_day``. These use
    cycle walking: the permutation is repeated until it yields such a date again, which permutes
    those dates among themselves.
    """
    num_rows, num_cols = DAY_FIELDS
    row_field = _feistel_field(f"day DIV {num_cols}", 0, num_rows)
    col_field = _feistel_field(f"day % {num_cols}", 0, num_cols)
    stop_condition = f"step > 1 AND dayofmonth(date_add({MIN_DATE}, day)) > {after_day}"
    steps = f"sequence(1, {_MAX_CYCLE_WALK_STEPS if after_day else 1})"

    def pseudonymize_date(permute: PermuteFunction) -> str:
        permuted = let(
            "n",
            permute(f"array({row_field}, {col_field})"),
            f"n[0] * {num_cols} + n[1]",
        )
        cycle_walk = f"aggregate({steps}, days, (day, step) -> IF({stop_condition}, day, {permuted}))"
        formatted = f"date_format(date_add({MIN_DATE}, {cycle_walk}), '{date_format}')"
        day_offset = f"datediff(try_to_date(value, '{date_format}'), {MIN_DATE})"
        return let(
            "days", day_offset, f"IF(days < {num_rows * num_cols}, {formatted}, NULL)"
        )

    return pseudonymize_date


# Supported formats. If several match a value, the first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
        _pseudonymize_email,
    ),
    PiiFormat("iban", r"[A-Z]{2}\d\d[A-Z0-9]{11,30}", _pseudonymize_iban),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?",
        _pseudonymize_iban,
    ),
    PiiFormat("card", r"[2-6]\d{12,18}|[7-9]\d{15}", _pseudonymize_card),
    PiiFormat(
        "card",
        r"[2-9]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}|\+1 ?[2-9]\d{9}",
        _pseudonymize_us_phone,
    ),
    PiiFormat(
        "phone", r"\+[2-9](?:[ .()-]{0,2}\d){7,14}", _pseudonymize_international_phone
    ),
    PiiFormat("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymize_ssn),
    PiiFormat("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymize_ipv4),
    PiiFormat(
        "ip",
        f"(?:{_IPV6_ROUTED_PREFIX}|{_IPV6_LINK_LOCAL_PREFIX}){_IPV6_GROUP}{{7}}",
        _pseudonymize_ipv6,
    ),
    PiiFormat(
        "ip",
        f"(?:{_IPV6_ROUTED_PREFIX}{_IPV6_GROUP}{{1,5}}|{_IPV6_LINK_LOCAL_PREFIX}):{_IPV6_GROUP}{{1,6}}",
        _pseudonymize_ipv6,
    ),
    PiiFormat(
        "mac",
        rf"{_HEX}{{2}}(?=:)(?<!\b{_HEX}{{2}}:..)(?::{_HEX}{{2}}){{5}}(?!:{_HEX})",
        _pseudonymize_mac_address,
    ),
    PiiFormat("date", rf"{_YEAR}-\d\d-\d\d", _make_date_pseudonymizer("yyyy-MM-dd")),
    PiiFormat("date", rf"{_YEAR}/\d\d/\d\d", _make_date_pseudonymizer("yyyy/MM/dd")),
    PiiFormat(
        "date",
        rf"{_UNAMBIGUOUS_DAY}/\d\d/{_YEAR}",
        _make_date_pseudonymizer("dd/MM/yyyy", after_day=12),
    ),
    PiiFormat(
        "date",
        rf"{_UNAMBIGUOUS_DAY}/\d/{_YEAR}",
        _make_date_pseudonymizer("dd/M/yyyy", after_day=12),
    ),
    PiiFormat("date", rf"\d\d/\d\d/{_YEAR}", _make_date_pseudonymizer("MM/dd/yyyy")),
    PiiFormat("date", rf"\d\d?/\d\d?/{_YEAR}", _make_date_pseudonymizer("M/d/yyyy")),
    PiiFormat("date", rf"\d\d\.\d\d\.{_YEAR}", _make_date_pseudonymizer("dd.MM.yyyy")),
    PiiFormat("date", rf"\d\d?\.\d\d?\.{_YEAR}", _make_date_pseudonymizer("d.M.yyyy")),
    PiiFormat(
        "date", rf"{_MONTH} \d\d?, {_YEAR}", _make_date_pseudonymizer("MMMM d, yyyy")
    ),
    PiiFormat(
        "date",
        rf"{_SHORT_MONTH} \d\d?, {_YEAR}",
        _make_date_pseudonymizer("MMM d, yyyy"),
    ),
    PiiFormat(
        "date", rf"\d\d? {_MONTH} {_YEAR}", _make_date_pseudonymizer("d MMMM yyyy")
    ),
    PiiFormat(
        "date", rf"\d\d? {_SHORT_MONTH} {_YEAR}", _make_date_pseudonymizer("d MMM yyyy")
    ),
)
PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in PII_FORMATS))
