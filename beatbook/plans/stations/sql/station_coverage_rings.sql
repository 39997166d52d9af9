WITH rings AS (SELECT station_id, division, unnest([1, 2, 5]) AS radius_km FROM sites),
covered AS (
    SELECT station_id, radius_km, is_firearm, count(*) OVER (PARTITION BY id, radius_km) AS in_reach
    FROM (SELECT row_number() OVER () AS id, lat, lon, is_firearm FROM located)
    JOIN distances USING (lat, lon) JOIN rings USING (station_id) WHERE km <= radius_km
)
SELECT station_id, radius_km, division, count(in_reach) AS incidents,
    count(*) FILTER (is_firearm) AS firearm_incidents, count(*) FILTER (in_reach = 1) AS sole_incidents
FROM rings LEFT JOIN covered USING (station_id, radius_km) GROUP BY ALL
