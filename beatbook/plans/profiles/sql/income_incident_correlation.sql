WITH kept AS (
    SELECT zip, income, year, dr_no
    FROM reports JOIN point_zips USING (lat, lon) JOIN zip_incomes USING (zip) WHERE year IS NOT NULL
),
observations AS (
    SELECT zip, income, year, count(dr_no) AS n
    FROM (SELECT * FROM (SELECT DISTINCT zip, income FROM kept), (SELECT DISTINCT year FROM kept))
    LEFT JOIN kept USING (zip, income, year) GROUP BY ALL
),
ranked AS (
    SELECT *, avg(by_income) OVER (PARTITION BY year, income) AS income_rank,
        avg(by_count) OVER (PARTITION BY year, n) AS count_rank
    FROM (
        SELECT *, row_number() OVER (PARTITION BY year ORDER BY income) AS by_income,
            row_number() OVER (PARTITION BY year ORDER BY n) AS by_count
        FROM observations
    )
)
SELECT year, count(*) AS zips, sum(n)::BIGINT AS incidents,
    nullif(corr(income, n), 'NaN'::DOUBLE) AS pearson,
    nullif(corr(income_rank, count_rank), 'NaN'::DOUBLE) AS spearman
FROM ranked GROUP BY year
