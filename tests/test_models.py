"""Tests that models beat their baselines on held-out reports without data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from beatbook.operators.kmeans import assign_clusters
from beatbook.plans.models import (
    cell_risk,
    monthly_forecast,
    reports,
    series,
    territories,
    zip_types,
)
from beatbook.sources.folder import DataFolder
from tests.city import format_raw_date, report, write_city_tables
from tests.support import (
    assert_same_rows,
    create_df,
    group_by_label,
    collect_sorted_rows,
    select_rows,
)

UNSEEN_REPORTS_FILTER = (
    "source_extract = 'current' AND dr_no NOT IN (SELECT dr_no FROM incidents_archive)"
)


def select_scalar(data_dir: str, query: str):
    return next(iter(select_rows(data_dir, query)[0].values()))


def test_firearm_model_beats_base_rate_without_target_leakage(
    spark, sample_dir, tmp_path
):
    scores = (
        reports.predict_firearm_use(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert len(scores) == select_scalar(
        sample_dir, f"SELECT count(*) FROM reports WHERE {UNSEEN_REPORTS_FILTER}"
    )
    base_rate = select_scalar(
        sample_dir,
        "SELECT avg(is_firearm::INT) FROM reports WHERE source_extract = 'archive'",
    )

    def log_loss(probability):
        return -np.log(np.where(scores.label == 1, probability, 1 - probability)).mean()

    assert log_loss(scores.probability) < 0.8 * log_loss(base_rate)

    model = PipelineModel.load(str(tmp_path))
    incidents_df = DataFolder(spark, sample_dir).incidents()
    no_firearm_df = incidents_df.withColumn("weapon_used_cd", lit("400"))
    assert_same_rows(
        *(
            reports.score_firearm_use(model, df).drop("label")
            for df in (incidents_df, no_firearm_df)
        )
    )


def test_firearm_model_uses_all_method_codes_and_raises_if_not_converged(
    spark, tmp_path
):
    reports_by_code = [
        report(code, mocodes=f"{code:04d}", weapon_used_cd="102" if code < 40 else None)
        for code in range(100)
    ]
    folder = DataFolder(
        spark, write_city_tables(tmp_path, incidents_archive=reports_by_code * 5)
    )
    model = reports.fit_firearm_model(folder.incidents())
    scores = reports.score_firearm_use(model, folder.incidents()).collect()
    assert all(abs(row.probability - row.label) < 0.3 for row in scores)
    with pytest.raises(RuntimeError, match="did not converge"):
        reports.fit_firearm_model(folder.incidents(), max_iterations=1)


def test_delay_model_beats_constant_baseline(spark, sample_dir, tmp_path):
    scores = (
        reports.predict_reporting_delay(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    baseline = select_scalar(
        sample_dir,
        "SELECT avg(ln(1 + (date_rptd - date_occ))) FROM reports "
        "WHERE source_extract = 'archive' AND date_rptd >= date_occ",
    )
    actual = np.log1p(scores.delay_days)
    model_msle = ((np.log1p(scores.predicted_days) - actual) ** 2).mean()
    assert model_msle < 0.8 * ((baseline - actual) ** 2).mean()
    assert PipelineModel.load(str(tmp_path)).stages


def test_models_score_rows_with_null_and_unseen_values(spark, tmp_path):
    null_row = dict.fromkeys(report(0)) | {"dr_no": 3}
    unseen_row = report(
        4, crm_cd="new", premis_desc="new", area="77", lat="1e30", mocodes="new"
    )
    data_dir = write_city_tables(
        tmp_path,
        incidents_archive=[report(1)],
        incidents_current=[report(1), null_row, unseen_row],
    )
    firearm_scores = collect_sorted_rows(reports.predict_firearm_use(spark, data_dir))
    assert [row[:2] for row in firearm_scores] == [(3, 0), (4, 1)]
    assert all(0 < probability < 1 for *_, probability in firearm_scores)
    [(dr_no, delay_days, predicted_days)] = collect_sorted_rows(
        reports.predict_reporting_delay(spark, data_dir)
    )
    assert (dr_no, delay_days) == (4, 1) and 0 <= predicted_days < 10


def test_inferred_areas_mostly_match_reported_areas(spark, sample_dir):
    predictions = (
        territories.infer_area_from_point(spark, sample_dir).toArrow().to_pandas()
    )
    assert len(predictions) == select_scalar(
        sample_dir, f"SELECT count(*) FROM located WHERE {UNSEEN_REPORTS_FILTER}"
    )
    assert predictions.inferred_area.notna().all()
    assert predictions[predictions.area.notna()].disagrees.mean() < 0.1


def test_outlier_points_are_assigned_an_area_seen_in_training(spark, tmp_path):
    data_dir = write_city_tables(
        tmp_path,
        incidents_archive=[report(1, area="5")],
        incidents_current=[
            report(2, area=None),
            report(3, area="9", lat="90", lon="-180"),
        ],
    )
    inferred_df = territories.infer_area_from_point(spark, data_dir)
    assert collect_sorted_rows(inferred_df, "dr_no", "inferred_area", "disagrees") == [
        (2, 5, True),
        (3, 5, True),
    ]


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(
    spark, sample_dir, tmp_path
):
    forecast_df = monthly_forecast.forecast_area_months(
        spark, sample_dir, out_dir=str(tmp_path)
    )
    errors = spark.read.parquet(str(tmp_path / "errors")).first()
    assert errors.model_error < 0.9 * errors.baseline_error

    counts = select_rows(
        sample_dir,
        "SELECT area, m, count(*) FILTER (year = 2023 AND month(date_rptd) = m), "
        "count(*) FILTER (year = 2022 AND month(date_rptd) = m) FROM reports, range(1, 13) t (m) "
        "WHERE area NOT NULL GROUP BY ALL HAVING min(year) < 2023 ORDER BY ALL",
    )
    assert collect_sorted_rows(forecast_df.drop("forecast")) == [
        tuple(row.values()) for row in counts
    ]
    incidents_df = DataFolder(spark, sample_dir).incidents("area", "date_rptd")
    no_lookahead_df = monthly_forecast.forecast_months(
        incidents_df.where("year(date_rptd) < 2023"), 2023
    )
    assert_same_rows(no_lookahead_df.drop("actual"), forecast_df.drop("actual"))


def test_forecast_is_robust_to_duplicate_rows_and_mistyped_year(spark, sample_dir):
    incidents_df = DataFolder(spark, sample_dir).incidents("area", "date_rptd")
    outliers_df = spark.range(12_000).selectExpr(
        "1", "make_date(IF(id = 0, 201, 2021), 3, 1)"
    )
    forecast_df = monthly_forecast.forecast_months(
        incidents_df.union(outliers_df), 2023
    )
    errors = monthly_forecast.compute_forecast_errors(forecast_df).first()
    assert errors.model_error < 0.9 * errors.baseline_error


def test_forecast_learns_seasonal_dip(spark):
    rng = np.random.default_rng(4)
    counts = [
        (month, int(rng.poisson(204 if month % 12 else 24))) for month in range(168)
    ]
    incidents_df = create_df(spark, "month int, count int", counts).selectExpr(
        "1 AS area",
        "add_months(DATE'2010-01-01', month) AS date_rptd",
        "explode(sequence(1, count))",
    )
    forecast_df = monthly_forecast.forecast_months(incidents_df, 2023)
    assert forecast_df.where("month = 1").first().forecast == pytest.approx(24, rel=0.2)
    errors = monthly_forecast.compute_forecast_errors(forecast_df).first()
    assert errors.model_error < errors.baseline_error


def test_forecast_fits_nonlinear_trend_with_low_noise(spark):
    count_expr = "int((400 + pow(id - 100, 2) / 100) * (1 + 0.1 * sin(id * pi() / 6)))"
    incidents_df = spark.range(168).selectExpr(
        "1 AS area",
        "add_months(DATE'2010-01-01', int(id)) AS date_rptd",
        f"explode(sequence(1, {count_expr}))",
    )
    forecast_df = monthly_forecast.forecast_months(incidents_df, 2023)
    errors = monthly_forecast.compute_forecast_errors(forecast_df).first()
    assert errors.model_error < errors.baseline_error


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(len(members) * members.var(axis=0).sum() for members in clusters)


def test_zip_clustering_cost_is_close_to_best_kmeans_restart(spark, sample_dir):
    zips = (
        zip_types.cluster_zip_profiles(spark, sample_dir)
        .orderBy("zip")
        .toArrow()
        .to_pandas()
    )
    expected_shares = select_rows(
        sample_dir,
        "SELECT count_if(premis_desc = 'STREET') / count(*), avg((day_split = 'night')::INT), "
        "avg(is_firearm::INT), count_if(crm_class = '1') / count(*) FROM reports "
        "JOIN point_zips USING (lat, lon) GROUP BY zip HAVING count(*) >= 20 ORDER BY zip",
    )
    points = zips.filter(like="_share").to_numpy()
    np.testing.assert_allclose(points, [list(row.values()) for row in expected_shares])

    rng, best_cost = np.random.default_rng(0), np.inf
    for _ in range(100):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_cost = min(best_cost, within_cluster_sum_of_squares(points, labels))
    assert set(zips.cluster_id) == {0, 1, 2, 3}
    assert (
        within_cluster_sum_of_squares(points, zips.cluster_id.to_numpy())
        <= 1.1 * best_cost
    )


@pytest.mark.parametrize("distinct", [2, 4, 5])
def test_cluster_count_is_min_of_k_and_distinct_profiles(spark, distinct):
    rows = [
        (str(n), max(n - 95 + distinct - 5, 0) / 10, 0.0, 0.0, 0.0) for n in range(100)
    ]
    schema = "street_share double, night_share double, firearm_share double, serious_share double"
    clustered = zip_types.cluster_profiles(
        create_df(spark, f"zip string, {schema}", rows)
    ).collect()
    assert len(clustered) == 100
    assert {row.cluster_id for row in clustered} == set(range(min(distinct, 4)))


def test_kmeans_raises_if_not_converged_within_max_steps(spark):
    feature_exprs = [f"rand({seed}) AS {name}" for seed, name in enumerate(["a", "b"])]
    with pytest.raises(RuntimeError, match="did not settle"):
        assign_clusters(
            spark.range(50).selectExpr(*feature_exprs), ["a", "b"], 2, max_steps=1
        )


def test_risk_model_learns_weekly_recurrence(spark):
    rng = random.Random(5)
    last_day = date(2023, 12, 31)
    rows = []
    for _ in range(3000):
        lat, day = 37 + rng.randrange(60) / 50, last_day - timedelta(
            days=rng.randrange(1400)
        )
        rows.append((lat, -112.0, day))
        while rng.random() < 0.5 and (day := day + timedelta(days=7)) <= last_day:
            rows.append((lat, -112.0, day))
    # The years 2203 and 1023 are deliberate typos.
    rows += [
        (37.0, -112.0, day)
        for day in (date(2203, 1, 1), date(1023, 1, 1), None, last_day)
    ]

    incidents_df = create_df(spark, "lat double, lon double, date_occ date", rows)
    risk_map_df, model = cell_risk.forecast_risk(incidents_df, as_of=last_day)
    model = model.first()
    cells = risk_map_df.collect()
    assert model.own_last_week_weight == pytest.approx(0.5, abs=0.08)
    assert model.model_error < 0.85 * model.baseline_error
    assert len(cells) == 60 and {cell.week_start for cell in cells} == {
        date(2024, 1, 1)
    }
    assert sum(cell.expected_incidents for cell in cells) == pytest.approx(30, rel=0.35)


def test_risk_map_starts_after_latest_incident_and_includes_new_cell(spark):
    rows = [
        (37.0, -112.0, date(2022, 9, 26) - timedelta(days=n % 900)) for n in range(5000)
    ]
    rows += [(37.5, -112.0, date(2022, 11, 15))] * 4
    incidents_df = create_df(spark, "lat double, lon double, date_occ date", rows)
    risk_map_df, _ = cell_risk.forecast_risk(incidents_df)
    assert collect_sorted_rows(risk_map_df, "cell_y", "week_start") == [
        (7400, date(2022, 11, 16)),
        (7500, date(2022, 11, 16)),
    ]


def test_detects_injected_series_among_background_incidents(spark, tmp_path):
    rng = random.Random(6)

    def format_day(offset: int) -> str:
        return format_raw_date(date(2020, 1, 1) + timedelta(days=offset))

    background = [
        report(n, date_occ=format_day(rng.randrange(700)), mocodes="0001")
        for n in range(100, 700)
    ]
    long_series = [
        report(
            n,
            date_occ=format_day(15 * n),
            lat=str(37.1 + n / 1000),
            mocodes="0001 0777",
        )
        for n in (1, 2, 3, 4)
    ]
    short_series = [report(n, lat="37.3", mocodes="0888") for n in (10, 11)]
    near_misses = [
        long_series[0] | {"dr_no": 20, "crm_cd": "999"},
        long_series[0] | {"dr_no": 21, "date_occ": format_day(300)},
        long_series[0] | {"dr_no": 22, "lat": "37.2"},
        long_series[0] | {"dr_no": 23, "mocodes": None},
    ]
    data_dir = write_city_tables(
        tmp_path,
        incidents_archive=background + long_series + short_series + near_misses,
        incidents_current=long_series,
    )
    linked = collect_sorted_rows(
        series.link_offence_series(spark, data_dir), "dr_no", "series_id"
    )
    assert group_by_label(linked) == {frozenset({1, 2, 3, 4}), frozenset({10, 11})}
    assert {series_id for _, series_id in linked} == {1, 10}


def test_detects_series_in_dense_data_with_few_false_positives_on_permuted_codes(spark):
    rng = random.Random(7)
    first_day = date(2020, 1, 1)
    codes = [f"{n:04d}" for n in range(200)]
    weights = [1 / (n + 10) for n in range(200)]

    def generate_event() -> tuple:
        day = first_day + timedelta(days=rng.randrange(700))
        return 37 + rng.random() / 50, -112 + rng.random() / 50, day

    # Each report has about 40 neighbours within the search radius and three weeks of its date.
    events = [generate_event() for _ in range(15_000)]
    mocodes = [" ".join(rng.choices(codes, weights, k=3)) for _ in events]
    for _ in range(40):
        (lat, lon, day), shared_codes = generate_event(), " ".join(rng.sample(codes, 4))
        events += [
            (lat + step / 2000, lon, day + timedelta(days=6 * step))
            for step in range(4)
        ]
        mocodes += [f"{shared_codes} {rng.choice(codes)}" for _ in range(4)]

    def find_linked_ids(mocodes: list[str]) -> set[int]:
        rows = [(n, *event, "310", mocodes[n]) for n, event in enumerate(events)]
        schema = "dr_no bigint, lat double, lon double, date_occ date, "
        schema += "crm_cd string, mocodes string"
        return {
            row.dr_no
            for row in series.find_series(create_df(spark, schema, rows)).collect()
        }

    linked_ids = find_linked_ids(mocodes)
    injected_ids = set(range(15_000, len(events)))
    assert len(linked_ids & injected_ids) >= 0.9 * max(
        len(injected_ids), len(linked_ids)
    )
    assert (
        len(find_linked_ids(rng.sample(mocodes, len(mocodes)))) < len(linked_ids) / 10
    )
