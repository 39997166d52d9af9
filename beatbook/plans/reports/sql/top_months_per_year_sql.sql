WITH months AS (
    SELECT year, month(date_rptd)::INTEGER AS month, count(*) AS crime_total FROM reports GROUP BY ALL
)
SELECT m.*, count(*)::INTEGER AS rank
FROM months m JOIN months ahead
    ON ahead.year = m.year AND (ahead.crime_total, ahead.month) >= (m.crime_total, m.month)
GROUP BY ALL HAVING count(*) <= 3 ORDER BY m.year, rank
