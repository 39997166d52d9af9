"""Distances on the WGS-84 ellipsoid as native Spark expressions.

Each point is first converted to a *position*: a struct of earth-centred, earth-fixed (ECEF) ``x``,
``y`` and ``z`` coordinates in km. The trigonometry is then computed once per point, and the
distance between nearby points takes only a few multiplications.
"""

from beatbook.functions import double, let

# WGS-84 ellipsoid parameters.
EQUATORIAL_KM = 6378.137
FLATTENING = 1 / 298.257223563
POLAR_KM = EQUATORIAL_KM * (1 - FLATTENING)

# Up to this chord length, the closed form's relative error is within 1e-9 (1e-12 at city scale).
SHORT_GEODESIC_KM = 400

_A = double(EQUATORIAL_KM)
_B = double(POLAR_KM)
_F = double(FLATTENING)
_ECCENTRICITY_SQUARED = double(1 - (POLAR_KM / EQUATORIAL_KM) ** 2)
_SECOND_ECCENTRICITY_SQUARED = double((EQUATORIAL_KM / POLAR_KM) ** 2 - 1)
_NEAR_ANTIPODAL_KM = 12_500
_ITERATIONS = 3
_BISECTIONS = 40


def position(lat: str = "lat", lon: str = "lon") -> str:
    """Convert a latitude and longitude in degrees to an ECEF position."""
    sin_lat = f"sin(radians({lat}))"
    cos_lat = f"cos(radians({lat}))"
    normal_radius = f"({_A} / sqrt(1 - {_ECCENTRICITY_SQUARED} * pow({sin_lat}, 2)))"
    return (
        f"struct({normal_radius} * {cos_lat} * cos(radians({lon})) AS x, "
        f"{normal_radius} * {cos_lat} * sin(radians({lon})) AS y, "
        f"{normal_radius} * (1 - {_ECCENTRICITY_SQUARED}) * {sin_lat} AS z)"
    )


def east_north_unit_vectors(lat: str, lon: str) -> tuple[str, str]:
    """Return the east and north unit vectors of the local tangent plane at a point."""
    sin_lat = f"sin(radians({lat}))"
    cos_lat = f"cos(radians({lat}))"
    sin_lon = f"sin(radians({lon}))"
    cos_lon = f"cos(radians({lon}))"
    return (
        f"struct(-{sin_lon} AS x, {cos_lon} AS y, 0D AS z)",
        f"struct(-{sin_lat} * {cos_lon} AS x, -{sin_lat} * {sin_lon} AS y, {cos_lat} AS z)",
    )


def offset_km(p: str, q: str, direction: str) -> str:
    """Project the displacement from position ``p`` to ``q`` onto a unit vector."""
    return (
        "(" + " + ".join(f"({q}.{i} - {p}.{i}) * {direction}.{i}" for i in "xyz") + ")"
    )


def project_to_surface(x: str, y: str, z: str) -> str:
    """Project ECEF coordinates radially onto the ellipsoid as a ``lat``, ``lon`` struct."""
    return (
        f"struct(degrees(atan2({z}, (1 - {_ECCENTRICITY_SQUARED}) * hypot({x}, {y}))) AS lat, "
        f"degrees(atan2({y}, {x})) AS lon)"
    )


def chord_km(p: str, q: str) -> str:
    """Return the Euclidean distance between two positions, a lower bound on the geodesic."""
    return (
        f"sqrt(pow({p}.x - {q}.x, 2) + pow({p}.y - {q}.y, 2) + pow({p}.z - {q}.z, 2))"
    )


def short_geodesic_km(p: str, q: str) -> str:
    """Return the geodesic distance between positions at most ``SHORT_GEODESIC_KM`` apart.

    The geodesic is approximated by a circular arc over the chord, using the ellipsoid's curvature
    at the midpoint in the chord's direction. The formula has no loop, so it supports Spark codegen.
    """
    chord = chord_km(p, q)
    slope = f"({p}.z - {q}.z) / greatest({chord}, 1e-15)"
    scaled_mid_z = f"({p}.z + {q}.z) / (2 * {_B})"
    diameter = (
        f"(2 * {_A} * sqrt(1 + {_SECOND_ECCENTRICITY_SQUARED} * pow({scaled_mid_z}, 2))"
        f" / (1 + {_SECOND_ECCENTRICITY_SQUARED} * pow({slope}, 2)))"
    )
    return f"({diameter} * asin({chord} / {diameter}))"


def geodesic_km(p: str, q: str, sql_type: str = "double") -> str:
    """Return the geodesic distance between any two positions, including antipodal ones."""
    return (
        f"CAST(IF({chord_km(p, q)} > {SHORT_GEODESIC_KM}, "
        f"{_long_geodesic_km(p, q)}, {short_geodesic_km(p, q)}) AS {sql_type})"
    )


def _long_geodesic_km(p: str, q: str) -> str:
    """Return the geodesic distance using Vincenty's series (1975).

    The series need the longitude difference ``omega`` on the auxiliary sphere. The usual
    fixed-point iteration diverges for near-antipodal points, so those use bisection. Exactly
    opposite latitudes would leave the azimuth undetermined, so one is perturbed by less than a
    millimetre. The remaining longitude residual is added as a distance along the parallel.
    """
    endpoints = f"""struct(
        {p}.z / {_B} AS sin1, hypot({p}.x, {p}.y) / {_A} AS cos1,
        IF(abs({p}.z + {q}.z) < 5e-7, 5e-7 - {p}.z, {q}.z) / {_B} AS sin2,
        hypot({q}.x, {q}.y) / {_A} AS cos2,
        atan2(abs({p}.x * {q}.y - {p}.y * {q}.x), {p}.x * {q}.x + {p}.y * {q}.y) AS span,
        {chord_km(p, q)} > {_NEAR_ANTIPODAL_KM} AS opposite)"""
    residual = f"""_ends.span - _omega + (1 - _arc.c) * {_F} * _arc.heading * (_arc.angle
        + _arc.c * sin(_arc.angle) * (cos(_arc.mid) + _arc.c * cos(_arc.angle) * cos(2 * _arc.mid))
    )"""
    correction = """cos(_arc.angle) * cos(2 * _arc.mid)
        - _arc.b / 6 * (4 * pow(sin(_arc.angle), 2) - 3) * cos(3 * _arc.mid)"""
    distance_km = f"""{_A} * _arc.heading * _missing + {_B} * _arc.a
        * (_arc.angle - _arc.b * sin(_arc.angle) * (cos(_arc.mid) + _arc.b / 4 * ({correction})))"""

    use_bisection = "_ends.opposite AND _step > 0"
    midpoint = f"least(pi(), _best.omega + {_F} * pi() / pow(2, _step))"
    candidate_omega = f"IF({use_bisection}, {midpoint}, _best.omega + _best.missing)"
    next_state = f"struct(_omega AS omega, _missing AS missing, {distance_km} AS km)"
    step = let(
        "_missing",
        residual,
        f"IF({use_bisection} AND _missing < 0, _best, {next_state})",
    )
    solver = f"""aggregate(
        sequence(0, IF(_ends.opposite, {_BISECTIONS}, {_ITERATIONS})),
        struct(_ends.span AS omega, 0D AS missing, 0D AS km),
        (_best, _step) -> {_bind_arc_terms(candidate_omega, step)}).km"""
    return let("_ends", endpoints, solver)


def _bind_arc_terms(omega: str, body: str) -> str:
    """Bind ``_omega`` and ``_arc`` within ``body``.

    ``_arc`` is the great-circle arc joining ``_ends`` across the longitude difference ``omega``.
    ``angle`` is its angular length, ``heading`` is the sine of its azimuth at the equator, and
    ``mid`` is twice the angular distance from the equator to its midpoint. ``a``, ``b`` and ``c``
    are Vincenty's coefficients.
    """
    east = "_ends.cos2 * sin(_omega)"
    north = "_ends.cos1 * _ends.sin2 - _ends.sin1 * _ends.cos2 * cos(_omega)"
    up = "_ends.sin1 * _ends.sin2 + _ends.cos1 * _ends.cos2 * cos(_omega)"
    start = f"""struct(
        atan2(hypot({east}, {north}), {up}) AS angle,
        _ends.cos1 * sin(atan2({east}, {north})) AS heading,
        atan2(_ends.sin1, _ends.cos1 * cos(atan2({east}, {north}))) AS from_equator)"""
    cos_sq_alpha = "(1 - pow(_start.heading, 2))"
    k = f"(1 - 2 / (sqrt(1 + {_SECOND_ECCENTRICITY_SQUARED} * {cos_sq_alpha}) + 1))"
    arc = f"""struct(
        _start.angle, _start.heading, 2 * _start.from_equator + _start.angle AS mid,
        (1 + _k * _k / 4) / (1 - _k) AS a, _k * (1 - 3 * _k * _k / 8) AS b,
        {_F} / 16 * {cos_sq_alpha} * (4 + {_F} * (4 - 3 * {cos_sq_alpha})) AS c)"""
    return let(
        "_omega", omega, let("_arc", let("_start", start, let("_k", k, arc)), body)
    )
