SELECT lat, lon, area, count(*) AS incidents, station_id, division, distance_km
FROM located JOIN distances USING (lat, lon) WHERE prec = area GROUP BY ALL
