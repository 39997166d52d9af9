WITH choices AS (
    SELECT list(distances ORDER BY distance_km, station_id) FILTER (prec = area)[1] AS own,
        list(distances ORDER BY distance_km, prec IS DISTINCT FROM area, station_id)[1] AS best
    FROM (SELECT row_number() OVER () AS id, area, lat, lon FROM firearms WHERE area IS NOT NULL)
    JOIN distances USING (lat, lon) GROUP BY id
)
SELECT own.division AS assigned_division, best.division AS nearest_division, count(*) AS incidents,
    avg(own.distance_km) AS assigned_km, avg(best.distance_km) AS nearest_km
FROM choices WHERE own.station_id IS NOT NULL GROUP BY ALL
