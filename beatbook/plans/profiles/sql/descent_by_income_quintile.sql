WITH bands AS (
    SELECT zip, (1 + 5 * (SELECT count(*) FROM zip_incomes poorer WHERE poorer.income < z.income)
        // (SELECT count(*) FROM zip_incomes))::INTEGER AS quintile
    FROM zip_incomes z
)
SELECT year, quintile, victim_descent, count(*) AS crime_total,
    count(*) / sum(count(*)) OVER (PARTITION BY year, quintile) AS share
FROM reports JOIN point_zips USING (lat, lon) JOIN bands USING (zip)
WHERE year IS NOT NULL AND victim_descent IS NOT NULL GROUP BY year, quintile, victim_descent
