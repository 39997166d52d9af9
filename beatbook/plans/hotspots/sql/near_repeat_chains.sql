WITH RECURSIVE events AS (
    SELECT date_occ, lat, lon, count(*) AS n, row_number() OVER (ORDER BY date_occ, lat, lon) AS id
    FROM firearms WHERE date_occ IS NOT NULL GROUP BY date_occ, lat, lon
),
near AS MATERIALIZED (
    SELECT id AS a, id2 AS b, {geodesic_km} AS km
    FROM events JOIN events other (date2, lat2, lon2, n2, id2)
        ON date2 BETWEEN date_occ - 7 AND date_occ + 7 AND abs(lat2 - lat) < 0.002
),
reach (a, b) AS (
    SELECT id, id FROM events
    UNION SELECT reach.a, near.b FROM reach JOIN near ON near.a = reach.b AND km <= 0.2
)
SELECT min(date_occ) AS first_date, arg_min(lat, id) AS first_lat, arg_min(lon, id) AS first_lon,
    max(date_occ) AS last_date, count(*) AS event_count, count(DISTINCT (lat, lon)) AS places,
    sum(n)::BIGINT AS incidents
FROM reach JOIN events ON id = b GROUP BY a HAVING a = min(b) AND count(*) > 1
