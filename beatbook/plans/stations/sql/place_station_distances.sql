SELECT lat, lon, station_id, count(*) AS incidents, distance_km,
    row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, station_id)::INTEGER AS rank
FROM firearms JOIN distances USING (lat, lon) GROUP BY lat, lon, station_id, distance_km
