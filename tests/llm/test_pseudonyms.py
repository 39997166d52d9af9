"""Tests for format-preserving pseudonymization. All names, numbers and keys are synthetic."""

import ipaddress
import re
from datetime import date, datetime

import pytest

from beatbook.llm.pseudonyms import pseudonymize
from tests.llm.corpus import DOCUMENT_SCHEMA, with_clashing_columns
from tests.support import create_df, get_physical_plan, collect_sorted_rows

KEY = "a key for the tests"
CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "4111-1111-1111-1111",
    "3782 822463 10005",
]
PHONES = ["+1 (877) 555-0142", "877-555-0142", "+18775550142", "+44 20 7946 0958"]
IBANS = ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"]
DATES = {
    "2024-02-29": "%Y-%m-%d",
    "02/29/2024": "%m/%d/%Y",
    "29.02.2024": "%d.%m.%Y",
    "2/29/2024": "%m/%d/%Y",
    "2024/02/29": "%Y/%m/%d",
    "February 29, 2024": "%B %d, %Y",
    "29 Feb 2024": "%d %b %Y",
}
OTHER_PII = [
    "ann.lee42@mail.example.com",
    "192.0.2.77",
    "123-45-6789",
    "+1 (017) 555-0113",
]
OTHER_PII += ["9792000000000003", "25/12/2020"]
IPV6 = ["2001:db8::8a2e:300:7004", "2001:0DB8:0000:0000:0000:8A2E:0300:7004"]
HEXADECIMAL = [
    *IPV6,
    "fe80::1ff:fe23:4567:890a",
    "00:00:5e:00:53:af",
    "aa:bb:cc:dd:ee:ff",
]
FIXED_WIDTH = [*CARDS, *PHONES, *IBANS, *list(DATES)[:3], *OTHER_PII]
NON_PII = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "2023-02-29 13/13/2020 1850-01-01 2100-06-01",
    "256.1.1.1 1.2.3.4.5 01.2.3.4",
    "666-45-6789 123-00-6789",
    "31/04/2020 at 12:30:45, feed::add, rows[2000::2], 43:51:43:a1:b5:fc:8b:b7:0a:3a",
    "version 4.0, a4111111111111111 and 3.4111111111111111, user@localhost",
    "No digits at all, é😀.",
    "",
    None,
]


def pseudonymize_texts(spark, texts, key=KEY, **options) -> list[str]:
    docs_df = with_clashing_columns(create_df(spark, DOCUMENT_SCHEMA, enumerate(texts)))
    rows = collect_sorted_rows(
        docs_df.select("doc_id", pseudonymize("text", key, **options).alias("text"))
    )
    return [text for _, text in rows]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    values = [*FIXED_WIDTH, *HEXADECIMAL, *DATES]
    texts = pseudonymize_texts(
        spark, [f"é ({value}), then {value}." for value in values]
    )
    return {
        v: re.fullmatch(r"é \((.*)\), then \1\.", text)[1]
        for v, text in zip(values, texts)
    }


def test_changes_values_and_preserves_format(pseudonyms):
    def to_format_mask(text: str) -> str:
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))

    assert all(pseudonym != value for value, pseudonym in pseudonyms.items())
    assert [to_format_mask(pseudonyms[value]) for value in FIXED_WIDTH] == list(
        map(to_format_mask, FIXED_WIDTH)
    )


def test_hex_addresses_preserve_format_and_round_trip(spark, pseudonyms):
    def to_format_mask(text: str) -> str:
        return re.sub("[0-9A-Fa-f]", "f", text)

    pseudonymized = [pseudonyms[value] for value in HEXADECIMAL]
    assert list(map(to_format_mask, pseudonymized)) == list(
        map(to_format_mask, HEXADECIMAL)
    )
    assert pseudonymize_texts(spark, pseudonymized, reverse=True) == HEXADECIMAL


def test_pseudonyms_are_valid_and_consistent_across_formats(pseudonyms):
    cards = [extract_digits(pseudonyms[card]) for card in CARDS]
    for card in cards:
        luhn_digits = "".join(
            str(int(digit) << position % 2) for position, digit in enumerate(card[::-1])
        )
        assert sum(map(int, luhn_digits)) % 10 == 0
    [iban] = {pseudonyms[iban].replace(" ", "") for iban in IBANS}
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(pseudonyms["192.0.2.77"])
    assert len({ipaddress.ip_address(pseudonyms[address]) for address in IPV6}) == 1
    assert (
        len(set(cards))
        == len({extract_digits(pseudonyms[phone])[-10:] for phone in PHONES})
        == 2
    )
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in DATES.items()
            }
        )
        == 1
    )


def test_pseudonyms_are_reversible_and_key_dependent(spark, pseudonyms):
    pseudonymized = [pseudonyms[value] for value in FIXED_WIDTH]
    assert pseudonymize_texts(spark, pseudonymized, reverse=True) == FIXED_WIDTH
    assert not set(pseudonymize_texts(spark, FIXED_WIDTH, key="another key")) & set(
        pseudonymized
    )


def test_ipv4_addresses_are_permuted_without_collisions_and_dates_stay_in_range(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    boundary_dates = [
        str(date.fromordinal(date(1900, 1, 1).toordinal() + n)) for n in (0, 73_049)
    ]
    *permuted, first_date, last_date = pseudonymize_texts(
        spark, [" ".join(addresses + boundary_dates)]
    )[0].split()
    assert sorted(permuted) == addresses
    assert sum(a == b for a, b in zip(permuted, addresses)) < 10
    assert all(
        "1900" < day <= "2100-01-01" and day not in boundary_dates
        for day in (first_date, last_date)
    )


def test_unambiguous_day_first_dates_remain_unambiguous(spark):
    days = (date.fromordinal(date(2020, 1, 1).toordinal() + n) for n in range(1500))
    text = " ".join(f"{day:%d/%m/%Y}" for day in days if day.day > 12)
    [pseudonymized] = pseudonymize_texts(spark, [text])
    assert all(
        datetime.strptime(day, "%d/%m/%Y").day > 12 for day in pseudonymized.split()
    )
    assert sum(a == b for a, b in zip(pseudonymized.split(), text.split())) < 3
    assert pseudonymize_texts(spark, [pseudonymized], reverse=True) == [text]


def test_same_format_ipv6_addresses_are_permuted_without_collisions(spark):
    addresses = [f"fe80::{number:x}" for number in range(0x100, 0x1000)]
    permuted = pseudonymize_texts(spark, [" ".join(addresses)])[0].split()
    assert sorted(permuted) == addresses != permuted


def test_non_pii_and_unselected_kinds_are_unchanged(spark):
    texts = [*NON_PII, "a" * 500_000 + " 1", "1" * 500_000, "a." * 250_000 + "@"]
    assert pseudonymize_texts(spark, texts) == texts
    assert pseudonymize_texts(spark, CARDS, kinds=["date", "ip"]) == CARDS


def test_physical_plan_has_no_python_udf_shuffle_or_plaintext_key(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(docs_df.select(pseudonymize("text", KEY).alias("text")))
    assert not re.search(f"Python|Arrow|Exchange|{KEY}", plan)


@pytest.mark.parametrize("options", [{"key": ""}, {"key": KEY, "kinds": ["name"]}])
def test_rejects_empty_key_or_unknown_kind(options):
    with pytest.raises(ValueError):
        pseudonymize("text", **options)
