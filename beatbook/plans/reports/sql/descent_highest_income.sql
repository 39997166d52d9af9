SELECT victim_descent, count(*) AS crime_total FROM extreme_pairs
WHERE income_end = 'highest' AND year = 2015 AND victim_descent IS NOT NULL
GROUP BY ALL ORDER BY crime_total DESC, victim_descent
