WITH top_months AS (
    SELECT count(*) AS total FROM reports WHERE year IS NOT NULL GROUP BY year, month(date_rptd)
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY count(*) DESC) <= 3
)
SELECT 'top_months_per_year' AS report, count(*) AS row_count,
    coalesce(sum(total), 0)::BIGINT AS incidents, NULL::DOUBLE AS mean_distance
FROM top_months
UNION ALL
SELECT 'street_dayparts', count(DISTINCT day_split), count(*), NULL
FROM reports WHERE premis_desc = 'STREET'
UNION ALL
SELECT 'descent_lowest_income', count(DISTINCT victim_descent), count(victim_descent), NULL
FROM extreme_pairs WHERE year = 2015 AND income_end = 'lowest'
UNION ALL
SELECT 'descent_highest_income', count(DISTINCT victim_descent), count(victim_descent), NULL
FROM extreme_pairs WHERE year = 2015 AND income_end = 'highest'
UNION ALL
SELECT 'assigned_distance_by_year', count(DISTINCT [year]), count(*), avg(distance_km) FROM assigned
UNION ALL
SELECT 'assigned_distance_by_division', count(DISTINCT [division]), count(*), avg(distance_km)
FROM assigned
UNION ALL
SELECT 'nearest_distance_by_year', count(DISTINCT [year]), count(*), avg(distance_km) FROM nearest
UNION ALL
SELECT 'nearest_distance_by_division', count(DISTINCT [division]), count(*), avg(distance_km)
FROM nearest
