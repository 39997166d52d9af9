"""Shared test helpers: DuckDB queries, table comparison and Python reference implementations."""

import math
import uuid
from collections.abc import Hashable, Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from beatbook.duckdb_sql import expand_query

INPUT_TABLES = (
    "incidents_archive",
    "incidents_current",
    "incident_updates",
    "extract_lines",
    "geocodes",
    "zip_income",
    "stations",
    "district_borders",
)


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    """Register the input tables as DuckDB views and run a SQL statement against them."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def select_rows(data_dir: str, query: str) -> list[dict]:
    """Query the typed DuckDB tables and return the rows as dicts."""
    return run_duckdb(data_dir, expand_query(query)).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    actual, expected = (
        _normalize_for_comparison(table, ordered) for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=2e-7, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_values, expected_values = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {actual_values} instead of {expected_values}"
            )


def _normalize_for_comparison(table: DataFrame | pa.Table, ordered: bool) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    types = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types, strict=True)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return (
        table
        if ordered
        else table.sort_by([(field.name, "ascending") for field in sort_fields])
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow so that no Python worker is needed."""
    arrow_schema = spark.read.schema(schema).parquet().toArrow().schema
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def file_states(folder: Path) -> dict[Path, int]:
    """Map each file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def capture_shuffle_bytes(spark: SparkSession):
    """Capture shuffle write bytes per stage in a list that is filled when the context exits."""
    return _capture_stage_metric(spark, "shuffleWriteBytes")


def capture_scan_row_counts(spark: SparkSession):
    """Capture file scan row counts per stage in a list that is filled when the context exits."""
    return _capture_stage_metric(spark, "inputRecords")


@contextmanager
def _capture_stage_metric(spark: SparkSession, metric: str):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metric_values = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metric_values
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    metric_values += [
        getattr(store.lastStageAttempt(stage_id), metric)() for stage_id in stage_ids
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Override Spark session config values and restore them when the context exits."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


# Make small inputs execute like large ones: no automatic broadcasts, multiple shuffle partitions.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def vincenty_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Return the WGS-84 geodesic distance in km by Vincenty's method; unreliable near antipodes."""
    semi_major = 6378.137
    flattening = 1 / 298.257223563
    semi_minor = semi_major * (1 - flattening)
    u1, u2 = (
        math.atan((1 - flattening) * math.tan(math.radians(lat)))
        for lat in (lat1, lat2)
    )
    sin1 = math.sin(u1)
    cos1 = math.cos(u1)
    sin2 = math.sin(u2)
    cos2 = math.cos(u2)
    delta_lon = omega = math.radians(lon2 - lon1)
    for _ in range(200):
        sin_sigma = math.hypot(
            cos2 * math.sin(omega), cos1 * sin2 - sin1 * cos2 * math.cos(omega)
        )
        if sin_sigma == 0:
            return 0.0
        cos_sigma = sin1 * sin2 + cos1 * cos2 * math.cos(omega)
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = cos1 * cos2 * math.sin(omega) / sin_sigma
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sm = cos_sigma - 2 * sin1 * sin2 / cos_sq_alpha if cos_sq_alpha else 0.0
        c = flattening / 16 * cos_sq_alpha * (4 + flattening * (4 - 3 * cos_sq_alpha))
        lon_term = sigma + c * sin_sigma * (
            cos_2sm + c * cos_sigma * (2 * cos_2sm**2 - 1)
        )
        omega, prev_omega = (
            delta_lon + (1 - c) * flattening * sin_alpha * lon_term,
            omega,
        )
        if abs(omega - prev_omega) < 1e-17:
            break
    u_sq = cos_sq_alpha * (semi_major**2 - semi_minor**2) / semi_minor**2
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    correction = cos_sigma * (2 * cos_2sm**2 - 1) - b / 6 * cos_2sm * (
        4 * sin_sigma**2 - 3
    ) * (4 * cos_2sm**2 - 3)
    return semi_minor * a * (sigma - b * sin_sigma * (cos_2sm + b / 4 * correction))


def group_by_label(pairs: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Group (member, label) pairs by label and return the sets of members."""
    groups = {}
    for member, label in pairs:
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Compute the connected components of an edge list by merging sets."""
    component_by_node = {}
    for a, b in edges:
        component_a = component_by_node.setdefault(a, {a})
        component_b = component_by_node.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            component_by_node.update(dict.fromkeys(component_b, component_a))
    return set(map(frozenset, component_by_node.values()))
