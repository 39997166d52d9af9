"""Statistics on the delay between an offence and its report."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.operators.ranking import value_at_percentile
from beatbook.sources.folder import DataFolder

DELAY_DAYS = "datediff(date_rptd, date_occ)"


def summarize_delays(incidents: DataFrame) -> DataFrame:
    """Compute exact delay statistics per occurrence year and offence from a histogram of delay days.

    Reports dated before their offence are counted only in ``negative_delays``.
    """
    valid_delay_expr = f"IF({DELAY_DAYS} >= 0, {DELAY_DAYS}, NULL)"
    histogram = (
        incidents.dropna(subset=["date_rptd", "date_occ"])
        .groupBy(
            *to_aliased_columns(
                year="year(date_occ)", crm_cd="crm_cd", days=valid_delay_expr
            )
        )
        .agg(
            *to_aliased_columns(
                reports="count_if(date_rptd >= date_occ)",
                negative="count_if(date_rptd < date_occ)",
                later="count_if(year(date_rptd) > year(date_occ))",
            )
        )
        .selectExpr(
            "*",
            "sum(reports) OVER (PARTITION BY year, crm_cd ORDER BY days) AS through",
            "sum(reports) OVER (PARTITION BY year, crm_cd) AS total",
        )
    )
    return histogram.groupBy("year", "crm_cd").agg(
        *to_aliased_columns(
            incidents="sum(reports)",
            negative_delays="sum(negative)",
            later_year="sum(later)",
            mean_days="try_divide(sum(days * reports), sum(reports))",
            median_days=value_at_percentile("days", 50, "through", "total"),
            p90_days=value_at_percentile("days", 90, "through", "total"),
            max_days="max(days)",
        )
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reporting delay for each offence type."""
    incidents = DataFolder(spark, data_dir).incidents("date_rptd", "date_occ", "crm_cd")
    return summarize_delays(incidents)
