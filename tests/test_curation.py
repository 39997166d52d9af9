"""Tests for the ingest, delivery, export, validation, reload and register jobs and their output."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from beatbook.plans.curation.deliveries import (
    DeliveryStore,
    csv_directory_scan,
    load_csv_files,
)
from beatbook.plans.curation.ingest import ingest_incidents
from beatbook.plans.curation.register import chronological_register
from beatbook.plans.curation.release import release_anonymised_incidents
from beatbook.plans.curation.reload import reload_extract
from beatbook.plans.curation.validation import VALIDATION_RULES, validate_incidents
from beatbook.sources.curated import read_curated, write_by_year
from beatbook.sources.folder import DataFolder
from beatbook.sources.schemas import CURATED_TYPES
from tests.city import (
    BOM,
    CSV_HEADER,
    format_csv_line,
    report,
    station,
    write_city_tables,
    write_csv_file,
)
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    file_states,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def write_extract_file(path: Path, *reports: dict, header=CSV_HEADER) -> str:
    return write_csv_file(path, header, [row.values() for row in reports])


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_ingest_unions_by_position_casts_types_and_overwrites(
    spark, tmp_path, file_format
):
    duplicate_report = report(
        1, vict_age="12.7", location_text=' 007, "A"\\ ', cross_street="a\nb"
    )
    invalid_report = report(
        2, date_rptd="2/30/2015", vict_age="---", lat="N/A", vict_descent=""
    )
    alternate_header = [f"column {position}" for position in range(23)]
    paths = [
        write_extract_file(tmp_path / "archive.csv", duplicate_report, invalid_report),
        write_extract_file(
            tmp_path / "current.csv", duplicate_report, header=alternate_header
        ),
    ]
    out_dir = str(tmp_path / "curated")
    ingest_incidents(spark, paths[1:], out_dir, file_format)
    result_df = ingest_incidents(spark, paths, out_dir, file_format)

    curated_df = read_curated(spark, out_dir)
    assert curated_df.dtypes == list(CURATED_TYPES.items())
    assert_same_rows(result_df, curated_df)
    columns = (
        "date_rptd",
        "area",
        "vict_age",
        "vict_descent",
        "location_text",
        "cross_street",
    )
    assert collect_sorted_rows(curated_df, "dr_no", *columns, "lat") == [
        *[(1, date(2015, 3, 14), "01", 12, "W", ' 007, "A"\\ ', "a\nb", 37.0)] * 2,
        (2, None, "01", None, None, None, None, None),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_year_filter_uses_partition_pruning(spark, tmp_path, file_format):
    reports = [report(1), report(2, date_rptd="1/1/2016"), report(3, date_rptd="?")]
    paths = [write_extract_file(tmp_path / "extract.csv", *reports)]
    ingest_incidents(
        spark, paths, str(tmp_path / "incidents"), file_format, by_year=True
    )
    data = DataFolder(spark, tmp_path)
    assert (
        data.curated().dtypes == list(CURATED_TYPES.items())
        and data.curated().count() == 3
    )
    filtered_df = data.incidents("dr_no", "date_rptd", year=2016)
    assert collect_sorted_rows(filtered_df) == [(2, date(2016, 1, 1))]
    assert re.search(
        r"PartitionFilters: .*report_year#\d+ = 2016", get_physical_plan(filtered_df)
    )


def test_ingest_rejects_unclosed_quote_but_allows_quote_in_unquoted_field(
    spark, tmp_path
):
    # These lines are intentionally malformed.
    extract_path = tmp_path / "extract.csv"
    out_dir = str(tmp_path / "out")
    extract_path.write_text('Dr No,Location\n1,5" PIPE\n2,"A, B"\n')
    ingested_df = ingest_incidents(spark, [str(extract_path)], out_dir)
    assert collect_sorted_rows(ingested_df) == [(1, '5" PIPE'), (2, "A, B")]
    extract_path.write_text('Dr No,Location\n1,"ELM\n2,OAK\n')
    with pytest.raises(ValueError, match="never closed"):
        ingest_incidents(spark, [str(extract_path)], out_dir)


def test_extract_readers_preserve_multiline_records(spark, tmp_path):
    path = write_extract_file(
        tmp_path / "incidents_current.csv", report(1, cross_street='a\n"b", c')
    )
    current_df = DataFolder(spark, tmp_path).extract("current")
    assert collect_sorted_rows(current_df, "dr_no", "cross_street", "lat") == [
        (1, 'a\n"b", c', "37.0")
    ]
    summary_df = reload_extract(spark, path, str(tmp_path / "table"))
    assert collect_sorted_rows(summary_df) == [("current", 2015, 0, 1)]


def test_ingest_rejects_mismatched_column_counts(spark, tmp_path):
    narrow_path = write_csv_file(tmp_path / "narrow.csv", ["a", "b"], [(1, 2)])
    with pytest.raises(ValueError, match=r"\[23, 2\]"):
        ingest_incidents(
            spark,
            [write_extract_file(tmp_path / "a.csv"), narrow_path],
            str(tmp_path / "out"),
        )


def test_strict_ingest_fails_on_invalid_date_and_preserves_existing_table(
    spark, tmp_path
):
    out_dir = str(tmp_path / "out")
    valid_path = write_extract_file(
        tmp_path / "sound.csv", report(1), report(2, date_occ=None)
    )
    ingest_incidents(spark, [valid_path], out_dir, strict=True)
    invalid_path = write_extract_file(
        tmp_path / "faulty.csv", report(3, date_occ="yesterday")
    )
    with pytest.raises(ValueError, match="yesterday"):
        ingest_incidents(spark, [valid_path, invalid_path], out_dir, strict=True)
    assert collect_sorted_rows(read_curated(spark, out_dir), "dr_no") == [(1,), (2,)]


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create a landing directory of CSV files with intentionally malformed lines."""
    line_suffix = format_csv_line(list(report(0, crm_cd_desc='A, "B" \\').values())[1:])
    lines = [
        format_csv_line(CSV_HEADER),
        f"007,{line_suffix}",
        "",
        '8,"unclosed',
        "9,short",
        f"10,{line_suffix},extra",
    ]
    lines += [
        f"x,{line_suffix}",
        format_csv_line(report(11, date_occ="13/13/2015").values()),
        f'1"2,{line_suffix}',
    ]
    landing_dir = tmp_path / "inbox"
    write_csv_file(
        landing_dir / "wide.csv", ["row", *CSV_HEADER], [(1, *report(20).values())]
    )
    (landing_dir / "desk.csv").write_text(BOM + "\r\n".join(lines), encoding="utf-8")
    return landing_dir


def test_directory_scan_returns_one_raw_row_per_line(spark, inbox):
    rows = {row.dr_no: row for row in csv_directory_scan(spark, str(inbox)).collect()}
    assert set(rows) == {"007", "8", "9", "10", "x", "11", '1"2', "1"}
    assert (rows["007"].file_name, rows["007"].crm_cd_desc) == ("desk.csv", 'A, "B" \\')
    assert (rows["9"].date_rptd, rows["9"].date_occ) == ("short", None)
    assert rows["10"].lon == "-112.0"


def test_directory_scan_keeps_tab_lines_and_first_row_after_blank_header(
    spark, tmp_path
):
    (tmp_path / "desk.csv").write_text("\n1,first\n\t\n \t\n   \n2,last\n")
    report_ids = [
        dr_no
        for (dr_no,) in collect_sorted_rows(
            csv_directory_scan(spark, str(tmp_path)), "dr_no"
        )
    ]
    assert report_ids == ["\t", " \t", "1", "2"]


def test_load_quarantines_bad_lines_and_processes_each_file_once(
    spark, inbox, tmp_path
):
    out_dir = str(tmp_path / "store")
    load_csv_files(spark, str(inbox), out_dir, files_per_load=1)
    load_csv_files(spark, str(inbox), out_dir)
    write_extract_file(inbox / "late.csv", report(30))
    assert collect_sorted_rows(load_csv_files(spark, str(inbox), out_dir)) == [
        ("desk.csv", 7, 1, 0, 4, 1, 1),
        ("late.csv", 1, 1, 0, 0, 0, 0),
        ("wide.csv", 1, 0, 1, 0, 0, 0),
    ]
    store = DeliveryStore(spark, out_dir)
    assert collect_sorted_rows(store.incidents(), "dr_no", "crm_cd_desc", "lat") == [
        (7, 'A, "B" \\', 37.0),
        (30, "ROBBERY", 37.0),
    ]
    quarantined_rows = collect_sorted_rows(store.quarantine())
    assert len(quarantined_rows) == 7
    assert quarantined_rows[0] == ("desk.csv", 4, '8,"unclosed', "bad_shape")


def test_export_round_trips_and_overwrites_existing_partitions(
    spark, awkward_dir, tmp_path
):
    incidents_df = DataFolder(spark, awkward_dir).curated()
    assert_same_rows(write_by_year(incidents_df, str(tmp_path), "csv"), incidents_df)
    subset_df = incidents_df.filter("year(date_rptd) = 2015 OR date_rptd IS NULL")
    write_by_year(subset_df, str(tmp_path), "csv")
    files = list(tmp_path.glob("*/*.csv"))
    assert {file.parent.name for file in files} == {
        "report_year=2015",
        "report_year=unknown",
    }
    assert all(file.read_bytes().startswith(b"dr_no,date_rptd,") for file in files)


def test_validation_stores_clean_and_quarantined_rows(spark, tmp_path):
    data_dir = write_city_tables(
        tmp_path / "city",
        incidents_archive=[report(1), report(2, vict_age="121", time_occ="930")],
        incidents_current=[report(3, date_occ="1/1/2020", vict_age="old")],
        stations=[station(1, "1", "A", 37, -112), station(2, "01", "A", None, None)],
    )
    validate_incidents(spark, data_dir, str(tmp_path / "out"))
    clean_df, quarantine_df, failures_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in (
            "reports/verdict=clean",
            "reports/verdict=quarantine",
            "failures_per_rule",
        )
    )
    assert collect_sorted_rows(clean_df, "dr_no", "vict_age") == [(1, 30)]
    assert collect_sorted_rows(quarantine_df, "dr_no", "raw.vict_age", "problems") == [
        (2, "121", "bad_time,bad_age"),
        (3, "old", "reported_early,bad_age"),
    ]
    expected = dict.fromkeys(VALIDATION_RULES, 0) | {
        "bad_age": 2,
        "bad_time": 1,
        "reported_early": 1,
    }
    assert dict(failures_df.collect()) == expected


def test_reload_overwrites_only_target_extract_partition(spark, tmp_path):
    table_dir = tmp_path / "table"
    reload_extract(
        spark,
        write_extract_file(tmp_path / "a.csv", report(1)),
        str(table_dir),
        "archive",
    )
    reload_extract(
        spark, write_extract_file(tmp_path / "b.csv", report(2)), str(table_dir)
    )
    archive_mtimes = file_states(table_dir / "source_extract=archive")

    updated_path = write_extract_file(
        tmp_path / "c.csv", report(1), report(2), report(3, date_rptd=None)
    )
    assert collect_sorted_rows(reload_extract(spark, updated_path, str(table_dir))) == [
        ("archive", 2015, 1, 1),
        ("current", None, 0, 1),
        ("current", 2015, 1, 2),
    ]
    rerun_df = reload_extract(spark, updated_path, str(table_dir))
    assert all(row.rows_before == row.rows_after for row in rerun_df.collect())
    assert file_states(table_dir / "source_extract=archive") == archive_mtimes


def test_register_is_globally_sorted_across_files(spark, awkward_dir, tmp_path):
    with settings(spark, LARGE_DATA_CONFIG):
        row_count = chronological_register(spark, awkward_dir, str(tmp_path)).count()
    files = sorted(tmp_path.glob("part-*"))
    seq_numbers = [
        seq_no for file in files for seq_no in pq.read_table(file)["seq_no"].to_pylist()
    ]
    assert len(files) > 1
    assert seq_numbers == list(range(1, row_count + 1))


def test_release_suppresses_quasi_identifiers_until_k_distinct_reports_match(
    spark, tmp_path
):
    reports = [report(1), report(1), report(2, vict_age="39")]
    reports += [report(3, rpt_dist_no="0102"), report(4, rpt_dist_no=None)]
    reports += [
        report(5, vict_age="0"),
        report(5, vict_age="0"),
        report(6, vict_descent="B"),
    ]
    reports += [report(7, date_occ="1/1/2016")] * 3
    data_dir = write_city_tables(tmp_path / "city", incidents_archive=reports)
    out_dir = tmp_path / "release"
    assert collect_sorted_rows(
        release_anonymised_incidents(spark, data_dir, str(out_dir), k=2)
    ) == [
        *[(0, 2015, 3, 1, "0101", 30, None, "W", "210")] * 3,
        *[(1, 2015, 3, 1, None, 30, None, "W", "210")] * 2,
        *[(4, 2015, None, None, None, None, None, None, "210")] * 3,
    ]
    assert collect_sorted_rows(spark.read.parquet(str(out_dir / "summary"))) == [
        (None, 3),
        (0, 3),
        (1, 2),
        (4, 3),
    ]
