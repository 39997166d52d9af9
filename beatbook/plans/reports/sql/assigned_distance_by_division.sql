SELECT division, avg(distance_km) AS average_distance, count(*) AS total_crimes
FROM assigned GROUP BY division ORDER BY total_crimes DESC, division NULLS FIRST
