SELECT station_id, division, avg(km) AS mean_km
FROM firearms JOIN distances USING (lat, lon) GROUP BY ALL
