-- On the reduced latitude u, a point lies at (cos u cos lon, cos u sin lon, sin u), up to scale.
WITH reduced AS (
    SELECT atan((1 - 1 / 298.257223563e0) * tan(radians(lat))) AS u, radians(lon) AS v FROM located
),
centre AS (
    SELECT degrees(atan2(z, (1 - 1 / 298.257223563e0) * sqrt(x * x + y * y))) AS lat2,
        degrees(atan2(y, x)) AS lon2
    FROM (SELECT sum(cos(u) * cos(v)) AS x, sum(cos(u) * sin(v)) AS y, sum(sin(u)) AS z FROM reduced)
)
SELECT dr_no, lat, lon, {geodesic_km} AS distance_km FROM located, centre
