SELECT income_end, victim_descent, count(*) AS crime_total FROM extreme_pairs
WHERE year = 2015 AND victim_descent IS NOT NULL
GROUP BY ALL ORDER BY income_end DESC, crime_total DESC, victim_descent
