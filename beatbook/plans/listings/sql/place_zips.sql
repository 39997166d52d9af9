SELECT * FROM (SELECT lat, lon, count(*) AS incidents FROM located GROUP BY ALL)
JOIN geocode_rows USING (lat, lon)
