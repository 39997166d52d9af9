WITH RECURSIVE places AS (
    SELECT lat, lon, count(*) AS incidents, row_number() OVER (ORDER BY lat, lon) AS id
    FROM firearms GROUP BY lat, lon
),
near AS MATERIALIZED (
    SELECT id AS a, id2 AS b, incidents2, {geodesic_km} AS km
    FROM places JOIN places other (lat2, lon2, incidents2, id2)
        ON lat2 BETWEEN lat - 0.001 AND lat + 0.001
),
cores AS (
    SELECT a AS id FROM near WHERE km <= 0.1 GROUP BY a
    HAVING sum(incidents2) >= greatest(4, (SELECT count(*) FROM firearms) / 5000)
),
to_core AS (SELECT a, b FROM near WHERE km <= 0.1 AND b IN (FROM cores)),
reach (a, b) AS (
    FROM to_core UNION SELECT reach.a, to_core.b FROM reach JOIN to_core ON to_core.a = reach.b
)
SELECT p.lat, p.lon, p.incidents,
    CASE WHEN p.id IN (FROM cores) THEN 'core' WHEN head.id IS NULL THEN 'noise' ELSE 'border' END AS kind,
    head.lat AS cluster_lat, head.lon AS cluster_lon
FROM places p
LEFT JOIN (SELECT a, min(b) AS b FROM reach GROUP BY a) firsts ON firsts.a = p.id
LEFT JOIN places head ON head.id = firsts.b
