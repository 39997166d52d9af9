"""Time to clearance for cases opened in the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.functions.parsing import read_text
from beatbook.operators.joins import join_lookup
from beatbook.plans.changes.feed import CHANGE_ORDER, IS_NEW, IS_WITHDRAWAL
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import materialize

CLEARED_STATUSES = ("ARREST", "CLOSED")

_MICROS_PER_DAY = 86_400 * 10**6


def compute_case_durations(updates: DataFrame) -> DataFrame:
    """Return the offence and whole ``days`` observed for each report opened in the feed, and
    whether it was ``cleared`` rather than censored by a withdrawal or the end of the feed.

    A case opens with the report's first ``new`` change. Earlier changes are ignored.
    """
    changes = updates.select(
        "*", *to_aliased_columns(moment=f"struct({', '.join(CHANGE_ORDER)})")
    )
    opening_expr = f"min(struct(moment, {read_text('crm_cd')} AS crm_cd))"
    open_events = materialize(
        changes.filter(IS_NEW)
        .groupBy("dr_no")
        .agg(*to_aliased_columns(opening=opening_expr))
    )
    close_events = changes.filter(
        f"{IS_WITHDRAWAL} OR case_status IN {CLEARED_STATUSES}"
    ).selectExpr("dr_no", f"struct(moment, NOT {IS_WITHDRAWAL} AS cleared) AS closing")
    first_close_events = (
        join_lookup(close_events, open_events, ["dr_no"])
        .filter("closing.moment >= opening.moment")
        .groupBy("dr_no")
        .agg(*to_aliased_columns(ending="min(closing)"))
    )
    cases = open_events.join(first_close_events, "dr_no", "left")
    cases = cases.withColumn("feed_end", updates.selectExpr("max(changed_at)").scalar())
    end_expr = "coalesce(ending.moment.changed_at, feed_end)"
    days_expr = f"(unix_micros({end_expr}) - unix_micros(opening.moment.changed_at)) DIV {_MICROS_PER_DAY}L"
    return cases.select(
        "opening.crm_cd",
        *to_aliased_columns(days=days_expr, cleared="ending.cleared IS TRUE"),
    )


def estimate_clearance(
    cases: DataFrame, within_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return observed clearances and the Kaplan-Meier clearance rate per offence and time horizon.

    The raw rate would be biased low, since recent cases have not been observed for the full horizon.
    """
    at_risk_expr = "sum(ended) OVER (PARTITION BY crm_cd ORDER BY days DESC)"
    daily_hazards = (
        cases.groupBy("crm_cd", "days")
        .agg(*to_aliased_columns(ended="count(*)", cleared="count_if(cleared)"))
        .select("*", *to_aliased_columns(hazard=f"cleared / {at_risk_expr}"))
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, within_days))})) AS within_days"
        )
    )
    hazard_expr = "IF(days < within_days, hazard, 0)"
    return daily_hazards.groupBy("crm_cd", "within_days").agg(
        *to_aliased_columns(
            cases="sum(ended)",
            cleared="sum(IF(days < within_days, cleared, 0))",
            cleared_share=f"IF(max({hazard_expr}) = 1, 1, 1 - exp(sum(log1p(-{hazard_expr}))))",
        )
    )


def case_clearance_rates(
    spark: SparkSession, data_dir: str, within_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the share of new cases cleared within a day, week or month for each offence."""
    return estimate_clearance(
        compute_case_durations(DataFolder(spark, data_dir).updates()), within_days
    )
