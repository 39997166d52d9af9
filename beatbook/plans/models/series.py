"""Link reports into candidate series by the same offender. Results are leads, not evidence.

Pairs of reports with the same offence code that are close in space and time are scored on all their
shared method codes. A pair's ``chance`` is the expected number of other reports that close,
multiplied by the relative frequency of each shared code within the offence.

Codes are not independent, so the score is misleading without calibration. The same search is run
with codes permuted within each offence, which breaks up real series and gives a null distribution.
The ``chance`` threshold is then chosen to limit the estimated false discovery rate.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import double, to_aliased_columns
from beatbook.functions.codes import method_codes
from beatbook.functions.grid import grid_cell_columns
from beatbook.operators.coincidences import find_coincident_pairs
from beatbook.operators.components import connected_components, relabel
from beatbook.operators.frames import count_by
from beatbook.operators.joins import KeySample, join_lookup
from beatbook.operators.lookups import POINT_COLUMNS
from beatbook.plans.hotspots.cells import CELL_KEY, explode_to_neighbours
from beatbook.sources.folder import DataFolder
from beatbook.sources.scratch import materialize, short_lived_shuffles

# Minimum span for estimating rates, so a short burst does not inflate its own background rate.
_MIN_SPAN_DAYS = 365
# Maximum reports per cell and period attributable to one series; more than this is a surge.
_SERIES_REPORTS = 10
_MICRODEGREES_PER_KM = 9000
_REPORTS_PER_PERMUTATION = 100_000
_STEPS_PER_DECADE = 10
# Search cost grows with the number of codes. A batch fits 40,000 reports with three codes each.
_SEARCH_COST = "pow(size(methods) + 2, 2)"
_COST_PER_BATCH = 1_000_000


def find_series(
    incidents: DataFrame,
    radius_km: float = 0.25,
    max_days: int = 21,
    max_false_share: float = 0.05,
) -> DataFrame:
    """Group linked reports into series, with a false discovery rate of about ``max_false_share``.

    ``series_id`` is the lowest report number in the series. All distinct rows for a report number
    are considered, and the one with the strongest link is returned with that link's ``chance``.
    """
    with short_lived_shuffles(incidents.sparkSession):
        links = _find_significant_links(incidents, radius_km, max_days, max_false_share)
    components = connected_components(links.selectExpr("a.dr_no a", "b.dr_no b"))
    members = (
        links.selectExpr("log_chance", "explode(array(a, b)) AS report")
        .groupBy("report.dr_no")
        .agg(*to_aliased_columns(link="min(struct(log_chance, report))"))
        .selectExpr("link.log_chance", "link.report.*", "dr_no AS series")
    )
    members = materialize(relabel(members, "series", components))
    series_stats = members.groupBy("series").agg(
        *to_aliased_columns(
            series_id="min(dr_no)",
            series_reports="count(*)",
            first_date="min(day)",
            last_date="max(day)",
        )
    )
    output_columns = (
        "dr_no",
        "day AS occurred_date",
        *POINT_COLUMNS,
        "crm_cd",
        "pow(10, log_chance) AS chance",
    )
    return join_lookup(members, series_stats, ["series"]).selectExpr(
        *series_stats.columns[1:], *output_columns
    )


def _find_significant_links(
    incidents: DataFrame, radius_km: float, max_days: int, max_false_share: float
) -> DataFrame:
    """Materialize the report pairs (``a``, ``b``) whose ``log_chance`` is within the threshold."""
    valid_incidents = incidents.dropna(subset=["date_occ", "crm_cd", "mocodes"])
    derived_columns = to_aliased_columns(day="date_occ", methods=method_codes())
    reports = materialize(
        valid_incidents.select(
            "dr_no", *POINT_COLUMNS, "crm_cd", *derived_columns
        ).distinct()
    )
    num_reports, span_days = reports.selectExpr(
        "count(*)", "datediff(max(day), min(day))"
    ).first()
    code_frequencies = materialize(_compute_code_frequencies(reports))
    with_neighbours = _with_expected_neighbours(
        reports, radius_km, 2 * max_days + 1, span_days or 0
    )
    sample = KeySample(reports.select("crm_cd"))
    with_frequencies = join_lookup(
        with_neighbours, code_frequencies, ["crm_cd"], sample=sample
    )
    encoded = materialize(
        _with_permuted_codes(_encode_method_codes(with_frequencies), num_reports)
    )

    # Most links are not significant, so the first pass only counts them to calibrate the threshold.
    # A second pass retrieves the significant ones.
    candidate_links = find_coincident_pairs(
        encoded,
        code_frequencies,
        ["codes", "shuffled"],
        "dr_no",
        radius_km,
        max_days,
        0,
    )
    threshold = _calibrate_threshold(
        candidate_links.filter("a != b AND log_chance < 0"), max_false_share
    )
    candidate_reports = encoded.filter(f"least_log_chance <= {double(threshold)}")
    report_struct = "struct(dr_no, day, lat, lon, crm_cd)"
    links = find_coincident_pairs(
        candidate_reports,
        code_frequencies,
        ["codes"],
        report_struct,
        radius_km,
        max_days,
        threshold,
    )
    return materialize(links.filter("a.dr_no != b.dr_no AND log_chance < 0"))


def _with_expected_neighbours(
    reports: DataFrame, radius_km: float, window_days: int, span_days: int
) -> DataFrame:
    """Add ``log_company``, the log10 expected count of same-offence neighbours in space and time.

    The estimate is the long-run rate in the report's 3x3 cell neighbourhood or, if larger, the
    count in its own cell and period in excess of what a single series could explain.
    """
    cell_size = int(radius_km * _MICRODEGREES_PER_KM * 2 / 3)
    key_columns = ("crm_cd", *CELL_KEY)
    period = f"floor(unix_date(day) / {window_days})"
    binned = reports.select(
        "*", *to_aliased_columns(**grid_cell_columns(cell_size), period=period)
    )
    neighbourhoods = explode_to_neighbours(count_by(binned, *key_columns)).groupBy(
        *key_columns
    )
    background_rate = f"greatest(sum(incidents) - 1, 1) * {window_days} / {max(span_days, _MIN_SPAN_DAYS)}"
    rates = neighbourhoods.agg(
        *to_aliased_columns(usual=background_rate, is_occupied="bool_or(is_own)")
    ).filter("is_occupied")
    surges = count_by(binned, *key_columns, "period").filter(
        f"incidents > {_SERIES_REPORTS}"
    )
    surges_by_period = to_aliased_columns(
        surges="map_from_entries(collect_list(struct(period, incidents)))"
    )
    cell_stats = materialize(
        rates.join(
            surges.groupBy(*key_columns).agg(*surges_by_period),
            list(key_columns),
            "left",
        )
    )
    with_rates = join_lookup(binned, cell_stats, key_columns)
    expected_neighbours = (
        f"greatest(usual, try_element_at(surges, period) - {_SERIES_REPORTS})"
    )
    return with_rates.select(
        *reports.columns,
        *to_aliased_columns(log_company=f"log10({expected_neighbours})"),
    )


def _compute_code_frequencies(reports: DataFrame) -> DataFrame:
    """Return each offence's recurring codes (``names``) and ``log_shares``, most frequent first."""
    agg_columns = to_aliased_columns(
        reports="count(*)", batches=f"ceil(sum({_SEARCH_COST}) / {_COST_PER_BATCH})"
    )
    offence_totals = materialize(reports.groupBy("crm_cd").agg(*agg_columns))
    code_counts = count_by(
        reports.selectExpr("crm_cd", "explode(methods) AS code"), "crm_cd", "code"
    )
    entry = "struct(log10((incidents - 1) / (reports - 1)) AS log_share, code)"
    return (
        code_counts.filter("incidents > 1")
        .join(offence_totals, "crm_cd")
        .groupBy("crm_cd", "batches")
        .agg(*to_aliased_columns(entries=f"sort_array(collect_list({entry}), false)"))
        .selectExpr(
            "crm_cd",
            "batches",
            "entries.code AS names",
            "entries.log_share AS log_shares",
        )
    )


def _encode_method_codes(reports: DataFrame) -> DataFrame:
    """Encode ``methods`` as ``codes``, an array of indexes into ``names``, rarest first.

    Reports with no recurring codes are dropped. ``least_log_chance`` is a lower bound on the
    ``log_chance`` of a report's links, and ``lot`` is a deterministic pseudo-random key.
    """
    indexes = "transform(methods, code -> int(array_position(names, code)) - 1)"
    codes = f"sort_array(array_remove({indexes}, -1), false)"
    entries = "transform(codes, n -> struct(log_shares[n], names[n]))"
    log_chance = (
        "log_company + aggregate(codes, 0D, (total, n) -> total + log_shares[n])"
    )
    encoded_struct = f"""struct(
        codes AS codes, xxhash64(dr_no, day, lat, lon, {entries}) AS lot,
        floor(({log_chance}) * {_STEPS_PER_DECADE}) / {_STEPS_PER_DECADE} AS least_log_chance)"""
    encoded_or_empty = f"transform(filter(array({codes}), codes -> size(codes) > 0), codes -> {encoded_struct})"
    passthrough_columns = (
        "dr_no",
        *POINT_COLUMNS,
        "crm_cd",
        "day",
        "log_company",
        "batches",
    )
    return reports.selectExpr(*passthrough_columns, f"inline({encoded_or_empty})")


def _with_permuted_codes(reports: DataFrame, num_reports: int) -> DataFrame:
    """Add ``shuffled`` by rotating ``codes`` within random, bounded-size buckets per offence."""
    num_buckets = max(1, math.ceil(num_reports / _REPORTS_PER_PERMUTATION))
    reports = reports.selectExpr("*", f"pmod(lot, {num_buckets}) AS ring")
    bucket_window = "PARTITION BY ring, crm_cd ORDER BY lot"
    permuted_codes = f"coalesce(lead(codes) OVER ({bucket_window}), first(codes) OVER ({bucket_window}))"
    return reports.selectExpr("* EXCEPT (lot, ring)", f"{permuted_codes} AS shuffled")


def _calibrate_threshold(links: DataFrame, max_false_share: float) -> float:
    """Return the highest log chance that keeps the estimated false discovery rate within bounds."""
    rounded_log_chance = f"ceil(log_chance * {_STEPS_PER_DECADE}) / {_STEPS_PER_DECADE}"
    endpoints = links.selectExpr(
        "code_list = 0 AS is_real", "log_chance", "explode(array(a, b)) dr_no"
    )
    best_scores = endpoints.groupBy("is_real", "dr_no").agg(
        *to_aliased_columns(step=f"min({rounded_log_chance})")
    )
    cumulative_window = "OVER (ORDER BY step)"
    threshold = (
        best_scores.groupBy("step")
        .agg(
            *to_aliased_columns(
                real="count_if(is_real)", false_finds="count_if(NOT is_real)"
            )
        )
        .selectExpr(
            "step",
            f"try_divide(sum(false_finds) {cumulative_window}, sum(real) {cumulative_window}) AS share",
        )
        .filter(f"share <= {double(max_false_share)}")
        .selectExpr("max(step)")
        .first()[0]
    )
    return -1e300 if threshold is None else threshold


def link_offence_series(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 0.25,
    max_days: int = 21,
    max_false_share: float = 0.05,
) -> DataFrame:
    """Link reports into candidate series by method codes, offence, location and date."""
    columns = ("dr_no", "date_occ", "crm_cd", "mocodes")
    incidents = DataFolder(spark, data_dir).located_incidents(*columns)
    return find_series(incidents, radius_km, max_days, max_false_share)
