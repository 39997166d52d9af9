"""Tests for string parsing, code mappings and geodesic distance."""

import math
import random
from datetime import date

import pytest

from beatbook.functions import codes, parsing
from beatbook.functions.geodesy import SHORT_GEODESIC_KM, geodesic_km, position
from beatbook.functions.grid import cell_index
from tests.support import create_df, settings, vincenty_km

CASES = {
    parsing.read_date: {
        "01/08/2020 12:00:00 AM": date(2020, 1, 8),
        "1/8/2020": date(2020, 1, 8),
        "2/29/2020 whatever follows": date(2020, 2, 29),
        "1/1/0001": date(1, 1, 1),
        **dict.fromkeys(
            ["2/30/2020", "2/29/2019", "13/1/2020", "0/1/2020", "1/1/0000", "1/8/20"]
        ),
        **dict.fromkeys(
            ["001/8/2020", " 1/8/2020", "1/8/2020\n", "2020-01-08", "١/8/2020", ""]
        ),
    },
    parsing.read_int: {
        "01": 1,
        "12.7": 12,
        "-12.7": -12,
        " +5 ": 5,
        "2147483647.9": 2147483647,
        "-2147483648": -2147483648,
        **dict.fromkeys(["2147483648", "---", "1e3", "1 2", "\t5", "٥", "0x10", ""]),
    },
    parsing.read_double: {
        "37": 37.0,
        " -112.50 ": -112.5,
        "3.7e1": 37.0,
        ".5": 0.5,
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", "N/A", ".", ""]
        ),
    },
    parsing.read_dollars: {
        "$9,500": 9500,
        "$45,250.75": 45250,
        "$120,000 ": 120000,
        **dict.fromkeys(["---", "$250,000+", "$"]),
    },
    parsing.read_zip: {
        "00134-2040": "00134",
        " 00134": " 00134",
        "1;2": "1;2",
        "-5": None,
    },
    parsing.read_clock_time: {
        "0000": "0000",
        "2359": "2359",
        **dict.fromkeys(["2400", "0975", "930", "12:30", "1200\n"]),
    },
    codes.day_part: {
        **dict.fromkeys(["0459", "2100", "930", "", None], "night"),
        **dict.fromkeys(["0500", "1159"], "morning"),
        **dict.fromkeys(["1200", "1659", "130"], "afternoon"),
        **dict.fromkeys(["1700", "2059"], "evening"),
    },
    codes.descent_label: {
        "X": "Unknown",
        "Z": "Asian Indian",
        "h": "h",
        "-": "-",
        None: None,
    },
    codes.is_firearm: {
        **dict.fromkeys(["102", "1AB"], True),
        **dict.fromkeys(["10", "1020", "400", " 10"], False),
    },
    codes.method_codes: {" 02  01 02 ": ["01", "02"], " ": [], None: None},
}

# Published WGS-84 geodesics in km; the last three are from Karney's "Algorithms for geodesics".
KNOWN_DISTANCES = [
    (34.0, -118.0, 34.0, -118.0, 0.0),
    (0.0, 0.0, 0.0, 1.0, 111.319491),
    (0.0, 0.0, 90.0, 0.0, 10001.965729),
    (-37.95103341667, 144.42486788889, -37.65282113889, 143.92649552778, 54.972271),
    (0.0, 0.0, 0.5, 179.5, 19936.288579),
    (0.0, 0.0, 0.0, 180.0, 20003.931459),
    (-30.0, 0.0, 29.9, 179.8, 19989.832828),
    (-30.12345, 0.0, -30.12344, 0.00005, 0.004944208),
]


def compute_distances(spark, point_pairs):
    """Compute the geodesic distance in both directions for each (lat, lon, lat, lon) tuple."""
    coords_df = create_df(spark, "a double, b double, c double, d double", point_pairs)
    pairs_df = coords_df.selectExpr(
        f"{position('a', 'b')} AS p", f"{position('c', 'd')} AS q"
    )
    return pairs_df.selectExpr(
        f"{geodesic_km('p', 'q')} AS go", f"{geodesic_km('q', 'p')} AS back"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_functions_return_expected_values(spark, function, ansi):
    input_df = create_df(spark, "text string", [(text,) for text in CASES[function]])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(input_df.selectExpr("text", function("text")).collect())
            == CASES[function]
        )


def test_valid_coordinates_require_north_latitude_and_west_longitude(spark):
    valid = [(34.0, -118.0), (0.5, -0.5), (90.0, -180.0)]
    invalid = [(0.0, 0.0), (34.0, 118.0), (90.1, -1.0), (1.0, -180.1), (None, -1.0)]
    points_df = create_df(spark, "lat double, lon double", valid + invalid)
    assert (
        list(map(tuple, points_df.filter(codes.has_valid_coordinates()).collect()))
        == valid
    )


def test_cell_index_assigns_boundary_points_to_higher_cell(spark):
    degrees_df = create_df(
        spark, "at double", [(37.005,), (37.0049,), (-112.005,), (-112.0051,)]
    )
    cell_indices = [row[0] for row in degrees_df.selectExpr(cell_index("at")).collect()]
    assert cell_indices == [7401, 7400, -22401, -22402]


def test_distance_matches_reference_values_within_two_millimetres(spark):
    actual = compute_distances(spark, [case[:4] for case in KNOWN_DISTANCES]).collect()
    expected = [case[4] for case in KNOWN_DISTANCES]
    assert [row.go for row in actual] == pytest.approx(expected, abs=2e-6)
    assert actual[0].go == 0


@pytest.mark.parametrize("km", [0.05, 5, 50, SHORT_GEODESIC_KM, 3000, 12000])
def test_distance_is_symmetric_and_matches_vincenty(spark, km):
    rng = random.Random(km)
    point_pairs = []
    for _ in range(200):
        lat = rng.uniform(-89, 89)
        lon = rng.uniform(-180, 180)
        bearing = rng.uniform(0, math.tau)
        other_lat = max(-90.0, min(90.0, lat + km / 111 * math.cos(bearing)))
        point_pairs.append((lat, lon, other_lat, lon + km / 111 * math.sin(bearing)))
    actual = compute_distances(spark, point_pairs).collect()
    expected = pytest.approx(
        [vincenty_km(*pair) for pair in point_pairs], rel=1e-9, abs=1e-11
    )
    assert [row.go for row in actual] == expected
    assert [row.back for row in actual] == expected


def test_distance_is_null_for_null_coordinate(spark):
    assert tuple(compute_distances(spark, [(None, 1.0, 2.0, 3.0)]).first()) == (
        None,
        None,
    )
