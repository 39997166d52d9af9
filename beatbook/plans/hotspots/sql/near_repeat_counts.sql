WITH events AS (SELECT date_occ, lat, lon, count(*) AS n FROM firearms GROUP BY ALL),
measured AS (
    SELECT (date2 - date_occ)::INTEGER AS days_apart, lat = lat2 AND lon = lon2 AS same, n * n2 AS n,
        {geodesic_km} AS km
    FROM events JOIN events later (date2, lat2, lon2, n2)
        ON date2 BETWEEN date_occ + 1 AND date_occ + 14 AND abs(lat2 - lat) < 0.002
),
banded AS (
    SELECT *, CASE WHEN same THEN 'same_place' WHEN km <= 0.1 THEN 'within_100m'
        WHEN km <= 0.2 THEN 'within_200m' END AS band
    FROM measured
)
SELECT band, days_apart, coalesce(sum(n), 0)::BIGINT AS pairs
FROM (SELECT unnest(['same_place', 'within_100m', 'within_200m']) AS band, range::INTEGER AS days_apart
    FROM range(1, 15))
LEFT JOIN banded USING (band, days_apart) GROUP BY ALL
