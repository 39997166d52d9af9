"""Tests for the standard reports: parameters, query plans, join strategies, publishing and CLI."""

from pathlib import Path

import pytest

from beatbook import cli
from beatbook.operators import joins
from beatbook.operators.joins import JOIN_STRATEGIES
from beatbook.plans.reports import dayparts, descent, distance, months, publish
from tests.city import report, station, write_city_tables, write_csv_file
from tests.support import (
    assert_same_rows,
    file_states,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

JOIN_NODES = {
    "broadcast": "BroadcastHashJoin Inner",
    "merge": "SortMergeJoin Inner",
    "shuffle_hash": "ShuffledHashJoin Inner",
    "shuffle_replicate_nl": "CartesianProduct Inner",
}
HINTED_REPORTS = [descent.descent_by_income_hinted, distance.assigned_distance_hinted]


@pytest.mark.parametrize("hinted_report", HINTED_REPORTS)
def test_each_join_strategy_is_applied_and_returns_same_rows(
    spark, awkward_dir, hinted_report
):
    expected = hinted_report(spark, awkward_dir).toArrow()
    for strategy in JOIN_STRATEGIES:
        result_df = hinted_report(spark, awkward_dir, strategy)
        plan = get_physical_plan(result_df)
        assert [name for name, node in JOIN_NODES.items() if node in plan] == [strategy]
        assert_same_rows(result_df, expected, ordered=True)


@pytest.mark.parametrize("hinted_report", HINTED_REPORTS)
def test_rejects_unknown_join_strategy(spark, awkward_dir, hinted_report):
    with pytest.raises(ValueError, match="bogus"):
        hinted_report(spark, awkward_dir, "bogus")


def test_explicit_broadcast_uses_filtered_subset_of_geocodes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "REQUESTED_BROADCAST_BYTES", 20_000)
    unmatched = [
        {"lat": f"38.{n}", "lon": f"-110.{n}", "zipcode": "99"} for n in range(20_000)
    ]
    data_dir = write_city_tables(
        tmp_path,
        incidents_archive=[report(1)],
        geocodes=[{"lat": "37", "lon": "-112", "zipcode": "01"}, *unmatched],
        zip_income=[{"zip_code": "01", "estimated_median_income": "$9"}],
    )
    result_df = descent.descent_by_income_hinted(spark, data_dir, "broadcast")
    assert JOIN_NODES["broadcast"] in get_physical_plan(result_df)
    assert result_df.collect() == [("lowest", "White", 1), ("highest", "White", 1)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    street_plan = get_physical_plan(dayparts.street_dayparts(spark, sample_dir))
    assert "EqualTo(premis_desc,STREET)" in street_plan
    assert "ReadSchema: struct<time_occ:string,premis_desc:string>" in street_plan
    distance_plan = get_physical_plan(
        distance.nearest_distance_by_year(spark, sample_dir)
    )
    assert "StringStartsWith(weapon_used_cd,1)" in distance_plan


def test_top_months_sql_allows_spaces_in_column_names_and_breaks_ties_by_latest_month(
    spark,
):
    dates = [
        "5/1/2011",
        "8/1/2011",
        "2/1/2011 x",
        "2/2/2011",
        "1/1/2011",
        "1/5/2024",
        "?",
        None,
    ]
    raw_df = create_df(spark, "`Date Rptd` string", [(text,) for text in dates])
    months.create_incidents_view(raw_df, "raw_reports")
    assert months.top_months_of_view(spark, "raw_reports", "Date Rptd").collect() == [
        (2011, 2, 2, 1),
        (2011, 8, 1, 2),
        (2011, 5, 1, 3),
        (2024, 1, 1, 1),
    ]


def test_count_day_parts_by_position_ignores_column_names(spark):
    rows = [("PARK", "0600"), ("PARK", "930"), ("PARK", None), ("park", "0600")]
    df = create_df(spark, "time_occ string, premis_desc string", rows)
    counts_df = dayparts.count_day_parts_by_position(df, 1, 0, "PARK")
    assert counts_df.collect() == [("night", 2), ("morning", 1)]


def test_zip_with_null_income_ranks_lowest_only_when_requested(spark, tmp_path):
    data_dir = write_city_tables(
        tmp_path,
        incidents_archive=[report(1)],
        geocodes=[{"lat": "37", "lon": "-112", "zipcode": "01"}],
        zip_income=[
            {"zip_code": "01"},
            {"zip_code": "02", "estimated_median_income": "$9"},
        ],
    )
    assert descent.descent_lowest_income(spark, data_dir, zips=1).collect() == []
    nulls_first_df = descent.descent_lowest_income(
        spark, data_dir, zips=1, missing_is_lowest=True
    )
    assert nulls_first_df.collect() == [("White", 1)]


def test_nearest_station_keeps_only_minimum_distance_rows_per_report_number(
    spark, tmp_path
):
    near_report = report(1, lat="37.01")
    far_report = report(1, lat="37.2")
    data_dir = write_city_tables(
        tmp_path,
        incidents_archive=[near_report, far_report, report(2, lat="0", lon="0")],
        incidents_current=[near_report],
        stations=[station(1, "9", "A", 37, -112), station(2, "9", "B", 37, -112)],
    )
    pairs = collect_sorted_rows(
        distance.incident_nearest_station(spark, data_dir), "dr_no", "lat", "division"
    )
    assert pairs == [(1, 37.01, "A")] * 2 + [(1, 37.01, "B")] * 2


def test_publish_resumes_after_failure_and_reruns_on_changed_input(
    spark, tmp_path, monkeypatch
):
    stations = [station(1, "1", "A", 37.01, -112)]
    data_dir = write_city_tables(
        tmp_path / "city", incidents_archive=[report(1)], stations=stations
    )
    out_dir = tmp_path / "out"

    def street_dayparts(*_, **__):
        return spark.range(4).selectExpr(
            "IF(id < 3, id, raise_error('stopped')) AS crime_total"
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(publish, "REPORTS", (months.top_months_per_year, street_dayparts))
        publish.publish_all_reports(spark, data_dir, str(out_dir))
    completed_dirs = [
        out_dir / "incidents",
        out_dir / "reports" / "top_months_per_year",
    ]
    states_before = list(map(file_states, completed_dirs))

    manifest_df = publish.publish_all_reports(spark, data_dir, str(out_dir))
    totals = dict(collect_sorted_rows(manifest_df, "report", "incidents"))
    assert (
        all(states_before) and list(map(file_states, completed_dirs)) == states_before
    )
    assert (
        len(totals),
        totals["street_dayparts"],
        totals["descent_lowest_income"],
    ) == (8, 1, 0)

    write_city_tables(
        tmp_path / "city", incidents_archive=[report(1), report(2)], stations=stations
    )
    manifest_df = publish.publish_all_reports(spark, data_dir, str(out_dir))
    assert (
        dict(collect_sorted_rows(manifest_df, "report", "incidents"))[
            "top_months_per_year"
        ]
        == 2
    )


def test_cli_end_to_end_from_raw_csv_to_reports(spark, tmp_path, capsys):
    header = [
        "DR_NO",
        "Date Rptd",
        "DATE OCC",
        "TIME OCC",
        "AREA ",
        "Part 1-2",
        "Vict Descent",
    ]
    header += ["Premis Desc", "Weapon Used Cd", "Status Desc", "LOCATION", "LAT", "LON"]
    day = "03/14/2016 12:00:00 AM"
    rows = [
        (
            1,
            day,
            day,
            "0530",
            "01",
            "1",
            "H",
            "STREET",
            "102",
            "",
            "ELM",
            "34",
            "-118.5",
        ),
        (2, day, day, "2300", "01", "1", "K", "PARK", "", "", "OAK", "34.1", "-118.5"),
    ]
    extracts = [
        write_csv_file(tmp_path / f"{n}.csv", header, [row])
        for n, row in enumerate(rows)
    ]
    data_dir = tmp_path / "data"
    write_csv_file(
        data_dir / "geocodes.csv",
        ["LAT", "LON", "ZIPcode"],
        [("34.0", "-118.5", "01-9")],
    )
    income_header = ["Zip Code", "Estimated Median Income"]
    write_csv_file(data_dir / "zip_income.csv", income_header, [("01", "$9,500")])
    write_csv_file(
        data_dir / "stations.csv",
        ["X", "Y", "FID", "DIVISION", "LOCATION", "PREC"],
        [("-118.25", "34", "1", "CENTRAL", "1 MAIN ST", "1")],
    )
    cli.main(
        [
            "ingest_incidents",
            "--extract-paths",
            *extracts,
            "--out-dir",
            f"{data_dir}/incidents",
        ]
    )
    assert "status_desc" in capsys.readouterr().out

    def run_job(job: str, *options: str) -> list[tuple]:
        cli.main(
            [
                job,
                "--data-dir",
                str(data_dir),
                "--save-to",
                str(tmp_path / job),
                *options,
            ]
        )
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / job)))

    assert run_job("top_months_per_year_sql", "--months", "1") == [(2016, 3, 2, 1)]
    assert run_job("street_dayparts", "--premises", "PARK") == [("night", 1)]
    assert run_job("street_dayparts_positional", "--premises-position", "7") == [
        ("morning", 1)
    ]
    assert run_job("nearest_distance_by_division") == [
        ("CENTRAL", pytest.approx(23.09619), 1)
    ]
    assert run_job("descent_lowest_income", "--year", "2016", "--explain") == [
        ("Hispanic/Latin/Mexican", 1)
    ]
    assert "GreaterThanOrEqual(date_rptd,2016-01-01)" in capsys.readouterr().out


def test_every_job_is_listed_in_cli_help_and_readme():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name in cli.discover_jobs():
        assert name in help_text and f"| `{name}` |" in readme
