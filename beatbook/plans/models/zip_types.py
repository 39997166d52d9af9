"""Cluster ZIP codes by their incident profiles."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.operators.kmeans import MAX_ITERATIONS, assign_clusters
from beatbook.operators.lookups import POINT_COLUMNS
from beatbook.plans.profiles.zips import INCIDENT_KINDS, KIND_COLUMNS, count_by_zip
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import checkpoint

_KINDS = {**INCIDENT_KINDS, "serious": "crm_class = '1'"}
_SHARE_COLUMNS = [f"{kind}_share" for kind in _KINDS]


def build_zip_profiles(
    incidents: DataFrame, geocodes: DataFrame, min_incidents: int = 20
) -> DataFrame:
    """Compute the share of street, night, firearm and serious incidents per ZIP code.

    ZIP codes with fewer than ``min_incidents`` incidents are excluded.
    """
    share_exprs = {
        f"{kind}_share": f"sum(IF({kind}, incidents, 0)) / sum(incidents)"
        for kind in _KINDS
    }
    return (
        count_by_zip(incidents, geocodes, **_KINDS)
        .groupBy("zip")
        .agg(*to_aliased_columns(incidents="sum(incidents)", **share_exprs))
        .filter(f"incidents >= {min_incidents:d}")
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 4, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Add a zero-based ``cluster_id`` using k-means.

    If there are fewer distinct profiles than clusters, each profile gets its own cluster.
    """
    return assign_clusters(checkpoint(profiles), _SHARE_COLUMNS, clusters, max_steps)


def cluster_zip_profiles(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 4,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster ZIP codes by their mix of incident types."""
    data = DataFolder(spark, data_dir)
    incidents = data.incidents(*POINT_COLUMNS, *KIND_COLUMNS, "crm_class")
    return cluster_profiles(
        build_zip_profiles(incidents, data.geocodes()), clusters, max_steps
    )
