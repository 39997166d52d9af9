"""Near-repeat analysis of incidents that occur close together in space and time.

Both jobs first aggregate incidents into *events*, the distinct combinations of day and place. Pairs
are counted by multiplying incident counts, which avoids a row-level self-join at high-count places.
"""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import double, to_aliased_columns
from beatbook.operators.cell_pairs import count_weighted_pairs
from beatbook.operators.frames import count_by
from beatbook.operators.lookups import POINT_COLUMNS
from beatbook.operators.proximity import cluster_within_radius, with_position
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import materialize

CLOSE_KM = 0.1
MAX_DISTANCE_KM = 0.2


def to_events(incidents: DataFrame) -> DataFrame:
    """Count incidents by ``day`` and place, skipping those without an occurrence date."""
    dated_incidents = incidents.filter("date_occ IS NOT NULL")
    return with_position(count_by(dated_incidents, *POINT_COLUMNS, day="date_occ"))


def count_near_repeats(incidents: DataFrame, max_days: int = 14) -> DataFrame:
    """Return exact incident pair counts per distance band and lag of 1 to ``max_days`` days."""
    events = materialize(to_events(incidents))
    weighted_events = events.withColumnRenamed("incidents", "weight")
    nearby_pairs = count_weighted_pairs(
        weighted_events, (CLOSE_KM, MAX_DISTANCE_KM), (1, max_days)
    ).selectExpr(
        "days_apart",
        "pairs",
        f"IF(distance_km <= {double(CLOSE_KM)}, 'close', 'farther') AS kind",
    )
    lookahead_window = (
        f"ORDER BY unix_date(day) RANGE BETWEEN 1 FOLLOWING AND {max_days:d} FOLLOWING"
    )
    later_events_expr = f"collect_list(struct(day, incidents)) OVER (PARTITION BY lat, lon {lookahead_window})"
    same_place_pairs = (
        events.selectExpr("day", "incidents", f"{later_events_expr} AS later")
        .selectExpr("day", "incidents", "explode(later) AS later")
        .selectExpr("datediff(later.day, day)", "incidents * later.incidents", "'same'")
    )
    day_lags = incidents.sparkSession.range(1, max_days + 1, numPartitions=1)

    kinds = ("same", "close", "farther")
    same_sum, close_sum, farther_sum = (
        f"sum(IF(kind = '{kind}', pairs, 0))" for kind in kinds
    )
    band_exprs = {
        "same_place": same_sum,
        "within_100m": f"{close_sum} - {same_sum}",
        "within_200m": farther_sum,
    }
    return (
        nearby_pairs.union(same_place_pairs)
        .union(day_lags.selectExpr("int(id)", "0L", "NULL"))
        .groupBy("days_apart")
        .agg(*to_aliased_columns(**band_exprs))
        .unpivot("days_apart", list(band_exprs), "band", "pairs")
        .select("band", "days_apart", "pairs")
    )


def find_chains(
    incidents: DataFrame, radius_km: float = MAX_DISTANCE_KM, max_days: int = 7
) -> DataFrame:
    """Summarise each chain of two or more events linked within ``radius_km`` and ``max_days``."""
    first_event_expr = "min(struct(day, lat, lon))"
    return (
        cluster_within_radius(to_events(incidents), radius_km, max_days)
        .groupBy("cluster")
        .agg(
            *to_aliased_columns(
                first_date=f"{first_event_expr}.day",
                first_lat=f"{first_event_expr}.lat",
                first_lon=f"{first_event_expr}.lon",
                last_date="max(day)",
                event_count="count(*)",
                places="count(DISTINCT lat, lon)",
                incidents="sum(incidents)",
            )
        )
        .filter("event_count > 1")
        .drop("cluster")
    )


def near_repeat_counts(
    spark: SparkSession, data_dir: str, max_days: int = 14
) -> DataFrame:
    """Count near-repeat pairs of firearm incidents by distance band and days apart."""
    return count_near_repeats(
        DataFolder(spark, data_dir).firearm_incidents("date_occ"), max_days
    )


def near_repeat_chains(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = MAX_DISTANCE_KM,
    max_days: int = 7,
) -> DataFrame:
    """Link firearm incidents that occur close together in space and time into chains."""
    incidents = DataFolder(spark, data_dir).firearm_incidents("date_occ")
    return find_chains(incidents, radius_km, max_days)
