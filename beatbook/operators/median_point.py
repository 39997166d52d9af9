"""Weighted geometric medians: the point that minimizes each group's mean geodesic distance."""

from pyspark.sql import DataFrame

from beatbook.functions import double, to_aliased_columns
from beatbook.functions.geodesy import (
    east_north_unit_vectors,
    geodesic_km,
    offset_km,
    position,
    project_to_surface,
)
from beatbook.operators.frames import repartition_across_cores
from beatbook.operators.joins import join_lookup
from beatbook.operators.proximity import with_position
from beatbook.operators.ranking import top_n_per_group
from beatbook.sources.scratch import checkpoint, truncate_lineage

MAX_ITERATIONS = 100

_NEWTON_FACTORS = (1, 0.5, 0.125)
_WEISZFELD_FACTORS = (1, 2, 8, 64)
_SAME_POINT_TOLERANCE_KM = "1e-9"


def compute_geometric_medians(
    points: DataFrame,
    group_col: str,
    tolerance: float = 0.001,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each group's ``incidents``, median (``site_lat``, ``site_lon``) and ``mean_km``.

    Each pass evaluates several steps from every group's current best site. Mean distance is convex
    and the optimum is at most twice the mean distance away, so a gradient norm below half the
    ``tolerance`` guarantees that the site is within tolerance. Converged groups are skipped in
    later passes. Raises ``RuntimeError`` if any group has not converged after ``max_passes``.
    """
    points = checkpoint(with_position(repartition_across_cores(points, "lat", "lon")))
    centroid = project_to_surface(
        *(f"sum(incidents * position.{axis})" for axis in "xyz")
    )
    max_weight_point = "max_by(struct(lat, lon), struct(incidents, lat, lon))"
    candidates = points.groupBy(group_col).agg(
        *to_aliased_columns(sites=f"array({max_weight_point}, {centroid})")
    )
    best_sites = truncate_lineage(
        _select_best_sites(
            _evaluate_sites(points, truncate_lineage(candidates), group_col), group_col
        )
    )

    exceeds_tolerance = f"slope > {double(0.9 * tolerance / 2)}"
    passes = 0
    while not (unconverged := best_sites.filter(exceeds_tolerance)).isEmpty():
        if passes >= max_passes:
            raise RuntimeError(
                f"The site of {group_col} {unconverged.first()[group_col]} is not proven to be within "
                f"{tolerance:.2%} of the best after {max_passes} passes."
            )
        evaluated_sites = _evaluate_sites(
            points, _generate_candidate_sites(unconverged, group_col), group_col
        )
        best_sites = truncate_lineage(
            _select_best_sites(best_sites.unionByName(evaluated_sites), group_col)
        )
        passes += 1
    return best_sites.select(group_col, "incidents", "site_lat", "site_lon", "mean_km")


def _with_local_frame(sites: DataFrame) -> DataFrame:
    east, north = east_north_unit_vectors("site_lat", "site_lon")
    return sites.select(
        "*",
        *to_aliased_columns(
            site=position("site_lat", "site_lon"), east=east, north=north
        ),
    )


def _evaluate_sites(
    points: DataFrame, candidates: DataFrame, group_col: str
) -> DataFrame:
    """Compute each candidate site's mean distance and its east/north gradient and Hessian terms."""
    sites = candidates.selectExpr(
        group_col, "inline(array_distinct(sites)) AS (site_lat, site_lon)"
    )
    pairs = join_lookup(points, _with_local_frame(sites), [group_col])
    east_offset, north_offset = (
        offset_km("site", "position", direction) for direction in ("east", "north")
    )
    planar_km = f"greatest(sqrt(pow({east_offset}, 2) + pow({north_offset}, 2)), {_SAME_POINT_TOLERANCE_KM})"
    pairs = pairs.select(
        "*",
        *to_aliased_columns(
            km=geodesic_km("site", "position"),
            eastward=f"{east_offset} / {planar_km}",
            northward=f"{north_offset} / {planar_km}",
        ),
    )
    weight = f"IF(km > {_SAME_POINT_TOLERANCE_KM}, incidents, 0)"
    weight_per_km = f"{weight} / greatest(km, {_SAME_POINT_TOLERANCE_KM})"
    # Points that coincide with the site reduce the subgradient norm by up to their weight.
    subgradient_norm = "greatest(hypot(pull_east, pull_north) - at_site, 0)"
    return (
        pairs.groupBy(group_col, "site_lat", "site_lon")
        .agg(
            *to_aliased_columns(
                incidents="sum(incidents)",
                mean_km="sum(incidents * km) / sum(incidents)",
                at_site=f"sum(incidents - {weight})",
                pull_east=f"sum({weight} * eastward)",
                pull_north=f"sum({weight} * northward)",
                curve_east=f"sum({weight_per_km} * northward * northward)",
                curve_north=f"sum({weight_per_km} * eastward * eastward)",
                curve_mixed=f"-sum({weight_per_km} * eastward * northward)",
                magnet_lat=f"max_by(lat, {weight_per_km})",
                magnet_lon=f"max_by(lon, {weight_per_km})",
            )
        )
        .select("*", *to_aliased_columns(slope=f"{subgradient_norm} / incidents"))
    )


def _select_best_sites(evaluated_sites: DataFrame, group_col: str) -> DataFrame:
    return top_n_per_group(
        evaluated_sites, [group_col], "mean_km, site_lat, site_lon", 1
    ).drop("rank")


def _generate_candidate_sites(best_sites: DataFrame, group_col: str) -> DataFrame:
    """Generate the next candidate sites from each group's current best site.

    Candidates are Newton steps, which converge quickly; Weiszfeld steps, which guarantee descent;
    and the input point with the largest inverse-distance weight, since both methods converge slowly
    when the optimum coincides with an input point.
    """
    determinant = "nullif(curve_east * curve_north - pow(curve_mixed, 2), 0)"
    newton = (
        f"coalesce((curve_north * pull_east - curve_mixed * pull_north) / {determinant}, 0)",
        f"coalesce((curve_east * pull_north - curve_mixed * pull_east) / {determinant}, 0)",
    )
    step_size = (
        "slope * incidents / hypot(pull_east, pull_north) / (curve_east + curve_north)"
    )
    weiszfeld = (f"pull_east * {step_size}", f"pull_north * {step_size}")
    steps = ", ".join(
        f"struct({double(factor)} * {east} AS east, {double(factor)} * {north} AS north)"
        for (east, north), factors in (
            (newton, _NEWTON_FACTORS),
            (weiszfeld, _WEISZFELD_FACTORS),
        )
        for factor in factors
    )
    next_site = project_to_surface(
        *(
            f"site.{axis} + step.east * east.{axis} + step.north * north.{axis}"
            for axis in "xyz"
        )
    )
    dominant_point = "struct(magnet_lat AS lat, magnet_lon AS lon)"
    sites = f"array_append(transform(array({steps}), step -> {next_site}), {dominant_point})"
    return _with_local_frame(best_sites).select(
        group_col, *to_aliased_columns(sites=sites)
    )
