SELECT division, n AS total_crimes, sorted[(50 * n + 99) // 100] AS p50_km,
    sorted[(90 * n + 99) // 100] AS p90_km, sorted[(99 * n + 99) // 100] AS p99_km, sorted[n] AS max_km
FROM (
    SELECT division, count(*) AS n, list(distance_km::DOUBLE ORDER BY distance_km) AS sorted
    FROM assigned GROUP BY division
)
