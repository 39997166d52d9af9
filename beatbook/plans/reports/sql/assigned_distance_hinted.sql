SELECT 'by_year' AS report, year, NULL::VARCHAR AS division,
    avg(distance_km) AS average_distance, count(*) AS total_crimes
FROM assigned GROUP BY year
UNION ALL
SELECT 'by_division', NULL, division, avg(distance_km), count(*) FROM assigned GROUP BY division
ORDER BY report DESC, year NULLS FIRST, total_crimes DESC, division NULLS FIRST
