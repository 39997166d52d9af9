SELECT lat, lon, count(*) AS incidents FROM located GROUP BY ALL ORDER BY incidents DESC, lat, lon
