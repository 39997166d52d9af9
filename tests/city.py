"""Builders for test input tables. All reports, addresses and malformed values are synthetic."""

import csv
import io
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from beatbook.sources.schemas import DETAIL_COLUMNS, REPORT_COLUMNS

BOM = "\N{BYTE ORDER MARK}"
FEED_START = datetime(2024, 1, 9, tzinfo=timezone.utc)
CSV_HEADER = [name.replace("_", " ").title() for name in REPORT_COLUMNS]


def _string_fields(*names: str) -> list[tuple]:
    return [(name, pa.string()) for name in names]


_REPORT_FIELDS = [("dr_no", pa.int64()), *_string_fields(*DETAIL_COLUMNS)]
_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SCHEMAS = {
    "incidents_archive": pa.schema(_REPORT_FIELDS),
    "incidents_current": pa.schema(_REPORT_FIELDS),
    "incident_updates": pa.schema(
        [
            ("update_id", pa.int64()),
            ("change_type", pa.string()),
            ("changed_at", _UTC_TIMESTAMP),
            ("published_at", _UTC_TIMESTAMP),
            *_REPORT_FIELDS,
        ]
    ),
    "extract_lines": pa.schema(
        [
            ("line_id", pa.int64()),
            *_string_fields("file_name"),
            ("line_no", pa.int32()),
            *_string_fields("raw_line"),
        ]
    ),
    "geocodes": pa.schema(_string_fields("lat", "lon", "zipcode")),
    "zip_income": pa.schema(
        _string_fields("zip_code", "community", "estimated_median_income")
    ),
    "district_borders": pa.schema(_string_fields("rpt_dist_no", "neighbour_dist_no")),
    "stations": pa.schema(
        [
            ("station_id", pa.int64()),
            *_string_fields("prec", "division", "location_text", "y", "x"),
        ]
    ),
}

_BAD_DATES = [
    "",
    "2/30/2015",
    "3/4/2015",
    "03/04/15",
    "1/1/0000",
    " 1/1/2015",
    "12/31/2015x",
    None,
]
_DIRTY_VALUES = {
    "date_rptd": _BAD_DATES,
    "date_occ": _BAD_DATES,
    "time_occ": [
        "930",
        "130",
        "12:30",
        "2400",
        "0975",
        "0500",
        "2100",
        "1200\n",
        "",
        None,
    ],
    "area": ["1", " 2 ", "3.9", "+4", "N/A", "99", "-1", "١", "", None],
    "rpt_dist_no": ["", None],
    "crm_cd": ["", " 1", None],
    "crm_cd_desc": ['SAID "HANDS UP", RAN', "back\\slash\\", ""],
    "mocodes": [
        " 0001  0002 0001 ",
        " ",
        " ".join(f"{code:04d}" for code in range(14)),
        "",
        None,
    ],
    "vict_age": [
        "0",
        "-3",
        "120",
        "121",
        "12.7",
        " 65",
        "---",
        "99999999999",
        "1e1",
        "",
        None,
    ],
    "vict_sex": ["-", "", None],
    "vict_descent": ["", " ", "-", "h", "White", None],
    "premis_desc": [
        "street",
        "STREET ",
        "CAFÉ",
        "CAFE\N{COMBINING ACUTE ACCENT}",
        "",
        None,
    ],
    "weapon_used_cd": ["10", "1040", "1AB", " 10", "1😀é", "104.0", ""],
    "case_status": ["", None],
    "location_text": ["  PADDED  ", "😀 ST", "～ ST", "", None],
    "cross_street": ["two\nlines", "dos\r\nline", 'a "b", c\\', "#hash", '"'],
    "lat": [
        "0",
        "-0.0",
        "NaN",
        "1e999",
        "37.01d",
        "3.7e1",
        "370100",
        "39.2",
        "52",
        "?",
        "",
        None,
    ],
    "lon": ["0", "112.0", "-112.000", " -112 ", "-1.12E+2", "-150.5", "Infinity", None],
}


def report(dr_no: int, **overrides: str | None) -> dict:
    """Build a valid raw report of a street robbery with a firearm, then apply ``overrides``."""
    defaults = {
        "date_rptd": "03/14/2015 12:00:00 AM",
        "date_occ": "03/13/2015 12:00:00 AM",
        "time_occ": "0930",
        "area": "01",
        "rpt_dist_no": "0101",
        "crm_class": "1",
        "crm_cd": "210",
        "crm_cd_desc": "ROBBERY",
        "vict_age": "30",
        "vict_descent": "W",
        "premis_desc": "STREET",
        "weapon_used_cd": "102",
        "case_status": "OPEN",
        "lat": "37.0",
        "lon": "-112.0",
    }
    return dict.fromkeys(REPORT_COLUMNS) | defaults | {"dr_no": dr_no} | overrides


def update(
    update_id: int, change_type: str, hours: float, dr_no: int, **overrides
) -> dict:
    """Build a change event that occurs ``hours`` after ``FEED_START``, published a minute later."""
    changed_at = FEED_START + timedelta(hours=hours)
    payload = {"dr_no": dr_no} if change_type == "withdraw" else report(dr_no)
    timestamps = {
        "changed_at": changed_at,
        "published_at": changed_at + timedelta(minutes=1),
    }
    return (
        {"update_id": update_id, "change_type": change_type}
        | timestamps
        | payload
        | overrides
    )


def station(
    station_id: int, precinct: str | None, division: str | None, lat, lon
) -> dict:
    """Build a row of the ``stations`` table."""
    coordinates = {
        name: None if value is None else str(value)
        for name, value in (("y", lat), ("x", lon))
    }
    attributes = {
        "prec": precinct,
        "division": division,
        "location_text": f"{station_id} MAIN ST",
    }
    return {"station_id": station_id} | attributes | coordinates


def format_raw_date(day: date) -> str:
    """Format a date as it appears in the raw extracts."""
    return f"{day:%m/%d/%Y} 12:00:00 AM"


def format_csv_line(values: Sequence) -> str:
    """Format one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def write_csv_file(path: Path, header: Sequence[str], rows: Sequence[Sequence]) -> str:
    """Write a CSV file with a header row and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{format_csv_line(row)}\n" for row in [header, *rows]).encode()
    )
    return str(path)


def to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build the named input table in Arrow; ``incidents_current`` uses ``area_id`` for ``area``."""
    table = pa.Table.from_pylist(list(rows), SCHEMAS[table_name])
    return (
        table.rename_columns({"area": "area_id"})
        if table_name == "incidents_current"
        else table
    )


def write_city_tables(folder: Path, files: int = 1, **tables: Sequence[dict]) -> str:
    """Write each input table as ``files`` Parquet files; omitted tables are written empty."""
    for name in SCHEMAS:
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        for part in range(files):
            arrow_table = to_arrow_table(name, tables.get(name, [])[part::files])
            pq.write_table(arrow_table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def write_skewed_city_tables(folder: Path, seed: int = 7) -> str:
    """Write a dataset heavily skewed toward one report number, location, file and duplicate row."""
    rng = random.Random(seed)
    locations = [("37.0", "-112.0")] + [
        (f"{37 + rng.gauss(0, stddev):.4f}", f"{-112 + rng.gauss(0, stddev):.4f}")
        for stddev in (0.002, 0.01, 0.05) * 40
    ]
    reports = generate_dirty_reports(rng, locations, 1500)
    zip_codes = [
        "00001",
        "00002-1234",
        "00003",
        "00004",
        "00005",
        "00006",
        " 00001",
        "-1",
        "",
        None,
    ]
    points = (
        locations[:1] * 3
        + locations[10:]
        + locations[-9:]
        + [("0", "0"), ("?", "-112"), (None, None)]
    )
    incomes = [
        ("00001", "$9,500"),
        ("00001", "$9,500"),
        ("00002", "$120,000"),
        ("00003", "$45,250.75"),
        ("00003", "$50,000"),
        ("00004", " $50,000 "),
        ("00005", "---"),
        ("00007", "$250,000+"),
        ("00008", "$130,000"),
        (None, "$50,000"),
        ("", None),
    ]
    return write_city_tables(
        folder,
        files=2,
        incidents_archive=reports[:900],
        incidents_current=reports[850:],
        incident_updates=generate_dirty_updates(rng, reports),
        extract_lines=_generate_dirty_lines(rng, reports),
        geocodes=[
            {"lat": lat, "lon": lon, "zipcode": zip_codes[i % len(zip_codes)]}
            for i, (lat, lon) in enumerate(points)
        ],
        zip_income=[
            {"zip_code": code, "estimated_median_income": income}
            for code, income in incomes
        ],
        stations=[
            station(1, "1", "CENTRAL", 37.0, -112.0),
            station(2, "02", "EAST", 37.01, -111.95),
            station(3, "2", "EAST", 37.03, -111.96),
            station(4, "3", "TRAFFIC", 37.01, -111.95),
            station(5, "4", None, None, -112.05),
            station(6, "4", "", 36.96, -112.04),
            station(7, None, "HARBOUR", 37.05, -112.06),
            station(8, "7", "OUTPOST", 45.0, -100.0),
        ],
    )


def generate_dirty_reports(
    rng: random.Random, locations: Sequence[tuple], count: int
) -> list[dict]:
    """Generate reports in random order, with dirty values in about one field in twelve."""
    reports = [report(1, mocodes="0001 0002 0003")] * (count // 5)
    while len(reports) < count:
        occurred_on = date(rng.choice([2014, 2015, 2015, 2022, 2023]), 1, 1)
        occurred_on += timedelta(
            days=rng.choice([rng.randrange(365), rng.randrange(60, 100)])
        )
        lat, lon = rng.choice(
            [locations[0], rng.choice(locations), rng.choice(locations)]
        )
        row = report(
            rng.choice([1, *rng.sample(range(2, count), 4)]),
            date_occ=format_raw_date(occurred_on),
            date_rptd=format_raw_date(
                occurred_on + timedelta(days=rng.choice([-2, 0, 0, 1, 9, 400]))
            ),
            time_occ=f"{rng.randrange(24):02d}{rng.choice([0, 59]):02d}",
            area=f"{rng.randint(1, 5):02d}",
            rpt_dist_no=f"{lat[:5]}{lon[:7]}",
            crm_class=rng.choice("12"),
            crm_cd=rng.choice(["210", "310", "624"]),
            mocodes=" ".join(
                f"{rng.randrange(9):04d}" for _ in range(rng.randint(1, 4))
            ),
            vict_age=str(rng.randrange(90)),
            vict_sex=rng.choice("MFX"),
            vict_descent=rng.choice("ABHWXZ"),
            premis_desc=rng.choice(["STREET", "PARK", "SHOP, SMALL"]),
            weapon_used_cd=rng.choice(["102", "109", "400", None]),
            case_status=rng.choice(["OPEN", "ARREST", "CLOSED"]),
            location_text=rng.choice(["1 ELM ST", "1  ELM ST"]),
            lat=lat,
            lon=lon,
        )
        row |= {
            name: rng.choice(values)
            for name, values in _DIRTY_VALUES.items()
            if rng.random() < 1 / 12
        }
        reports.append(row)
        if rng.random() < 0.05:
            reports.append(
                row | rng.choice([{}, {"dr_no": count + len(reports)}, {"area": "9"}])
            )
    rng.shuffle(reports)
    return reports


def generate_dirty_updates(rng: random.Random, reports: Sequence[dict]) -> list[dict]:
    """Generate a feed with duplicates, tied times, fractional seconds and an unknown change type."""
    updates = []
    for update_id in rng.sample(range(1000), 240):
        payload = rng.choice(reports) | {
            "dr_no": rng.choice([1, *rng.sample(range(-5, 50), 2)])
        }
        change_type = rng.choice(["new", "amend", "amend", "withdraw", "Withdraw"])
        hours = rng.choice([rng.randrange(0, 720, 24), rng.uniform(0, 720)])
        row = update(update_id, change_type, hours, payload["dr_no"])
        row["published_at"] += timedelta(
            seconds=rng.choice([-60.5, 0, 3540, 3540.9, 3541, 9e5])
        )
        updates += [row if change_type == "withdraw" else row | payload] * rng.choice(
            [1, 1, 1, 1, 2]
        )
    updates += updates[:1] * 100
    rng.shuffle(updates)
    return updates


def _generate_dirty_lines(rng: random.Random, reports: Sequence[dict]) -> list[dict]:
    header = format_csv_line(CSV_HEADER)
    valid_lines = [
        line
        for line in (format_csv_line(row.values()) for row in reports)
        if "\n" not in line
    ]
    details = format_csv_line(list(report(0).values())[1:])
    dirty_lines = [
        "",
        "   ",
        "\t",
        " \t ",
        "1,2,3",
        f"7,{details},extra",
        f'"7",{details}',
    ]
    dirty_lines += [
        f" 7,{details}",
        f",{details}",
        f"{'9' * 18},{details}",
        f"{'9' * 19},{details}",
        header,
    ]
    lines_by_file = {
        "busy.csv": [header, *rng.sample(valid_lines, 200), *dirty_lines],
        "with mark, 100%+é.csv": [
            f'{BOM}"Dr No"' + header.removeprefix("Dr No"),
            *valid_lines[:5],
        ],
        "wide.csv": [f"row,{header}", *(f"1,{line}" for line in valid_lines[:5]), ""],
        "header_only.csv": [header],
        "blank_header.csv": ["", *valid_lines[:3]],
    }
    rows = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]
    rows.append(("no_header.csv", 2, valid_lines[0]))
    columns = SCHEMAS["extract_lines"].names
    return [
        dict(zip(columns, (line_id, *row), strict=True))
        for line_id, row in enumerate(rows)
    ]
