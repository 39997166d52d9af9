"""Tests for URL filtering with mined rules and allow/block lists. All URLs are synthetic."""

import random
import re
from itertools import combinations

import pytest

from beatbook.llm.queries import LISTED_URL_RULES
from beatbook.llm.url_filter import RULE_SCHEMA, classify_urls, mine_block_rules
from tests.llm.corpus import with_clashing_columns
from tests.support import create_df, collect_sorted_rows, settings

LABELLED_URL_SCHEMA = "url string, unwanted boolean"
PAGE_SCHEMA = "page_id bigint, url string"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelling only casino pages and forum pages about pills as unwanted."""
    rng, urls = random.Random(seed), []
    for page_id in range(count):
        site = rng.choice(["casino", "forum", "clinic", "news", "shop", "wiki"])
        topic = rng.choice(["pills", "cars", "food", "maps"])
        tld = rng.choice(["org", "net"])
        is_unwanted = site == "casino" or (site, topic) == ("forum", "pills")
        urls.append((f"https://{site}.{tld}/{topic}/{page_id}", is_unwanted))
    return urls


def test_mined_rules_match_brute_force_and_generalize_to_held_out_urls(spark):
    examples = [
        (url, is_unwanted != (i % 25 == 0))
        for i, (url, is_unwanted) in enumerate(generate_labelled_urls(0, 900))
    ]
    transactions = []
    for url, is_unwanted in examples:
        _, site, tld, topic, _ = re.findall(r"\w+", url)
        transactions.append(
            ({f"host:{site}", f"host:{tld}", f"path:{topic}"}, is_unwanted)
        )
    expected = {}
    for size in (1, 2, 3):
        for itemset in {
            itemset
            for tokens, _ in transactions
            for itemset in combinations(sorted(tokens), size)
        }:
            labels = [
                is_unwanted
                for tokens, is_unwanted in transactions
                if tokens.issuperset(itemset)
            ]
            is_minimal = not any(
                set(antecedent) < set(itemset) for antecedent in expected
            )
            if is_minimal and sum(labels) >= 9 and sum(labels) >= 0.7 * len(labels):
                expected[itemset] = pytest.approx(
                    (sum(labels) / len(labels), sum(labels) / 900)
                )

    edge_cases = [(None, True), ("https://news.org/cars", None), *[examples[1]] * 500]
    rules_df = mine_block_rules(
        create_df(spark, LABELLED_URL_SCHEMA, examples + edge_cases), min_support=0.01
    )
    assert {
        tuple(r.body): (r.confidence, r.support) for r in rules_df.collect()
    } == expected
    assert set(expected) == {("host:casino",), ("host:forum", "path:pills")}

    held_out = generate_labelled_urls(1, 300)
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [(page_id, url) for page_id, (url, _) in enumerate(held_out)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        verdicts = collect_sorted_rows(
            classify_urls(pages_df, rules_df), "page_id", "verdict"
        )
    assert [verdict == "block" for _, verdict in verdicts] == [
        is_unwanted for _, is_unwanted in held_out
    ]


def test_long_url_template_yields_one_rule_instead_of_all_subsets(spark):
    template = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    examples = [(f"http://spam.biz/{template}/{n}", True) for n in range(10)]
    examples += [(f"http://fine.org/{n}", False) for n in range(10)]
    [rule] = mine_block_rules(
        with_clashing_columns(create_df(spark, LABELLED_URL_SCHEMA, examples))
    ).collect()
    assert (len(rule.body), rule.confidence, rule.support) == (66, 1.0, 0.5)


def test_longest_listed_rule_takes_precedence_over_mined_rules(spark):
    expected = {
        "http://Example.COM/en/bets?x=/": (
            "example.com",
            "/en/bets",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/#": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/bets": (
            "notexample.com",
            "/en/bets",
            "com/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=://a.net/es/": ("example.com", "", None, "allow"),
        "ftp://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://a.org/Bets": ("a.org", "/Bets", None, "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(None, None), (None, None), *enumerate(expected)]
    )
    mined_rules_df = create_df(
        spark, RULE_SCHEMA, [(["path:bets"], "path:bets", 0.9, 0.1)]
    )
    classified_df = classify_urls(
        with_clashing_columns(pages_df), mined_rules_df, LISTED_URL_RULES
    )
    rows = collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in rows] == [
        expected[None],
        expected[None],
        *expected.values(),
    ]


def test_individually_predictive_tokens_are_not_combined(spark):
    words = [first + second for first in "abcde" for second in "stuvwxyz"]
    spam = [
        (f"http://x.test/{'/'.join(sorted(set(words) - {word}))}", True)
        for word in words
    ]
    clean = [(f"http://x.test/{page_id}", False) for page_id in range(60)]
    rules_df = mine_block_rules(create_df(spark, LABELLED_URL_SCHEMA, spam + clean))
    expected = [([f"path:{word}"], 1.0, 0.39) for word in words]
    assert collect_sorted_rows(rules_df, "body", "confidence", "support") == expected


def test_listed_rules_give_same_results_as_dataframe_or_dict(spark):
    listed_rules = {
        "com/": "allow",
        "a.com/en/": "block",
        "www.a.com/en/": "allow",
        "B.net": "block",
    }
    listed_rules |= {"com/en/x/": "allow", "a.com/e": "allow"}
    hosts = [
        "a.com",
        "WWW.a.com",
        "x.www.a.com",
        "aa.com",
        "com",
        "b.net",
        "c.b.net",
        "net",
        "",
    ]
    paths = ["", "/", "/e", "/en", "/en/", "/en/x/y?q", "/EN/"]
    urls = [
        None,
        "a.com/en/",
        *(f"http://{host}{path}" for host in hosts for path in paths),
    ]
    pages_df = create_df(spark, PAGE_SCHEMA, enumerate(urls * 2))
    empty_rules_df = spark.createDataFrame([], RULE_SCHEMA).limit(0)

    def create_rules_df(*rules):
        return create_df(spark, "rule string, verdict string", rules)

    filler_rules_df = spark.range(50_000).selectExpr(
        "'a.com/page/' || id AS rule", "'block' AS verdict"
    )
    listed_rules_df = create_rules_df(
        *listed_rules.items(), (None, None), ("B.net", "allow")
    ).union(filler_rules_df)
    actual = collect_sorted_rows(
        classify_urls(pages_df, empty_rules_df, listed_rules_df)
    )
    assert actual == collect_sorted_rows(
        classify_urls(pages_df, empty_rules_df, listed_rules)
    )
    assert collect_sorted_rows(
        classify_urls(pages_df, empty_rules_df, create_rules_df())
    ) == collect_sorted_rows(classify_urls(pages_df, empty_rules_df))
    with pytest.raises(ValueError):
        classify_urls(pages_df, empty_rules_df, create_rules_df(("a.com/", None)))
