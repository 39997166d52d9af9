"""Tests that series detection finds every pair and shuffles reports rather than candidate pairs.

All reports in these tests are synthetic.
"""

import itertools
import random
from datetime import date, timedelta

import pytest

from beatbook.operators import coincidences
from beatbook.plans.models import series
from beatbook.sources.scratch import SHUFFLE_CLEANUP_SETTING
from tests.support import (
    create_df,
    collect_sorted_rows,
    capture_shuffle_bytes,
    vincenty_km,
)

FIRST_DAY = date(2020, 1, 1)


@pytest.mark.parametrize("limit", [0, -1.5])
def test_coincident_pairs_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(coincidences, "REACHES_PER_TILE", 2)
    monkeypatch.setattr(coincidences, "PAIRS_AT_ONCE", 50)
    rng = random.Random(3)
    log_shares = [-n / 16 for n in range(30)]
    locations = [
        (37 + rng.random() / 100, -112 + rng.random() / 100) for _ in range(30)
    ]
    nearby_pairs = {
        (p, q)
        for p in locations
        for q in locations
        if p == q or vincenty_km(*p, *q) <= 0.25
    }
    events = [
        (
            FIRST_DAY + timedelta(days=rng.randrange(100)),
            rng.choice(locations) if n % 2 else locations[0],
            rng.uniform(-1, 4),
            sorted(
                rng.sample(range(30), rng.choice([2, 3, 3, 4, 7, 25])), reverse=True
            ),
        )
        for n in range(600)
    ]

    expected = set()
    pairs = [*itertools.combinations(range(600), 2), *((n, n + 600) for n in range(40))]
    events += events[:40]
    for a, b in pairs:
        days, points, log_neighbour_counts, (codes_a, codes_b) = zip(
            events[a], events[b], strict=True
        )
        matched_log_shares = [log_shares[code] for code in codes_a if code in codes_b]
        is_in_range = points in nearby_pairs and abs((days[0] - days[1]).days) <= 21
        if (
            is_in_range
            and matched_log_shares
            and max(log_neighbour_counts) + sum(matched_log_shares) <= limit
        ):
            expected.add((a, b, max(log_neighbour_counts) + sum(matched_log_shares)))

    schema = "dr_no bigint, crm_cd string, batches bigint, day date, lat double, lon double, "
    schema += "log_company double, codes array<int>"
    rows = [
        (n, "310", 3, day, *point, *rest)
        for n, (day, point, *rest) in enumerate(events)
    ]
    offences_df = create_df(
        spark,
        "crm_cd string, batches bigint, log_shares array<double>",
        [("310", 3, log_shares), ("999", 1, log_shares)],
    )
    reports_df = create_df(spark, schema, reversed(rows))
    result_df = coincidences.find_coincident_pairs(
        reports_df, offences_df, ["codes"], "dr_no", 0.25, 21, limit
    )
    assert len(expected) > 1000
    assert (
        set(
            collect_sorted_rows(
                result_df.selectExpr("least(a, b)", "greatest(a, b)", "log_chance")
            )
        )
        == expected
    )


def test_shuffle_size_is_bounded_with_common_codes_at_one_location(spark):
    rng = random.Random(4)
    codes = [f"{n:04d}" for n in range(20)]
    days = [FIRST_DAY + timedelta(days=rng.randrange(365)) for _ in range(3000)]
    rows = [
        (n, 37.0, -112.0, day, "310", " ".join(rng.sample(codes, 6)))
        for n, day in enumerate(days)
    ]
    schema = "dr_no bigint, lat double, lon double, date_occ date, crm_cd string, mocodes string"
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with capture_shuffle_bytes(spark) as shuffle_bytes:
        series.find_series(create_df(spark, schema, rows)).collect()
    assert 0 < sum(shuffle_bytes) < 500 * len(rows)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
