"""Incident concentration by place, where a place is a distinct coordinate pair."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.operators.frames import count_by
from beatbook.operators.lookups import POINT_COLUMNS
from beatbook.operators.ranking import top_n_per_group
from beatbook.sources.folder import DataFolder


def rank_places(incidents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top places per report year and area, with their share and most common address."""
    group_keys = ["year", "area"]
    valid_incidents = incidents.dropna(subset=["date_rptd", "area"])
    address_counts = count_by(
        valid_incidents, "area", *POINT_COLUMNS, "location_text", year="year(date_rptd)"
    )
    totals = address_counts.groupBy(*group_keys).agg(
        *to_aliased_columns(total="sum(incidents)")
    )
    address_mode_expr = "min(IF(location_text IS NULL, NULL, struct(-incidents, location_text))).location_text"
    place_counts = address_counts.groupBy(*group_keys, *POINT_COLUMNS).agg(
        *to_aliased_columns(incidents="sum(incidents)", location_text=address_mode_expr)
    )
    return (
        top_n_per_group(place_counts, group_keys, "incidents DESC, lat, lon", top_n)
        .join(totals, group_keys)
        .selectExpr(
            *group_keys,
            "rank",
            *POINT_COLUMNS,
            "incidents",
            "incidents / total AS share",
            "location_text",
        )
    )


def measure_concentration(incidents: DataFrame) -> DataFrame:
    """Compute concentration metrics for each report year.

    The metrics are the fewest places that account for half the incidents, the share of the top 1%
    of places, and the Gini coefficient. Places with equal counts are interchangeable, so they are
    binned by incident count (``size``) rather than ranked. N incidents yield under sqrt(2N) bins.
    """
    place_counts = count_by(
        incidents.filter("date_rptd IS NOT NULL"),
        *POINT_COLUMNS,
        year="year(date_rptd)",
    )
    histogram = place_counts.groupBy("year", *to_aliased_columns(size="incidents")).agg(
        *to_aliased_columns(members="count(*)")
    )
    cumulative_window = "(PARTITION BY year ORDER BY size DESC)"
    year_window = "(PARTITION BY year)"
    histogram = histogram.select(
        "*",
        *to_aliased_columns(
            places_above=f"sum(members) OVER {cumulative_window} - members",
            incidents_above=f"sum(members * size) OVER {cumulative_window} - members * size",
            places=f"sum(members) OVER {year_window}",
            incidents=f"sum(members * size) OVER {year_window}",
        ),
    )
    needed_for_half = "(incidents - 2 * incidents_above + 2 * size - 1) DIV (2 * size)"
    reaches_half = f"{needed_for_half} BETWEEN 1 AND members"
    top_percent_places = (
        "greatest(0, least(members, (places + 99) DIV 100 - places_above))"
    )
    pairwise_differences = "double(members) * (incidents_above - places_above * size)"
    return histogram.groupBy("year", "incidents", "places").agg(
        *to_aliased_columns(
            places_for_half=f"min(IF({reaches_half}, places_above + {needed_for_half}, NULL))",
            top_percent_share=f"sum(size * {top_percent_places}) / incidents",
            gini=f"sum({pairwise_differences}) / places / incidents",
        )
    )


def top_places_per_area(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """List the places with the most reports in each area and year."""
    incidents = DataFolder(spark, data_dir).located_incidents(
        "date_rptd", "area", "location_text"
    )
    return rank_places(incidents, places)


def place_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated incidents are across places in each year."""
    return measure_concentration(
        DataFolder(spark, data_dir).located_incidents("date_rptd")
    )
