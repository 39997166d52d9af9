WITH donors AS (
    SELECT lat AS lat2, lon AS lon2, zip FROM geocode_rows
    WHERE zip IS NOT NULL AND lat > 0 AND lat <= 90 AND lon >= -180 AND lon < 0
),
missed AS (
    SELECT lat, lon, count(*) AS incidents
    FROM located ANTI JOIN donors ON lat = lat2 AND lon = lon2 GROUP BY ALL
),
closest AS (
    SELECT * FROM (
        SELECT *, {geodesic_km} AS km FROM missed JOIN donors ON lat2 BETWEEN lat - 0.003 AND lat + 0.003
    )
    WHERE km <= 0.25 QUALIFY km <= min(km) OVER (PARTITION BY lat, lon) + 0.00001
)
SELECT lat, lon, incidents, min(zip) AS zip, min(km) AS distance_km
FROM missed LEFT JOIN closest USING (lat, lon, incidents) GROUP BY ALL
