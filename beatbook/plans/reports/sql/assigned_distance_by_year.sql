SELECT year, avg(distance_km) AS average_distance, count(*) AS total_crimes
FROM assigned GROUP BY year ORDER BY year NULLS FIRST
