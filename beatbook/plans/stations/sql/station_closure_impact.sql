WITH served AS (
    SELECT lat, lon, station_id, distance_km, lead(distance_km) OVER by_distance AS second_km
    FROM distances WINDOW by_distance AS (PARTITION BY lat, lon ORDER BY distance_km, station_id)
    QUALIFY row_number() OVER by_distance = 1
)
SELECT station_id, division, count(dr_no) AS incidents, avg(distance_km) AS current_km,
    avg(second_km) AS fallback_km, max(second_km)::DOUBLE AS worst_fallback_km
FROM sites LEFT JOIN (FROM firearms JOIN served USING (lat, lon)) USING (station_id) GROUP BY ALL
