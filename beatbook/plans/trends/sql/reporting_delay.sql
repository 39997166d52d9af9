SELECT year, crm_cd, len(days) AS incidents, negative_delays, later_year, list_avg(days) AS mean_days,
    days[(len(days) + 1) // 2] AS median_days, days[(9 * len(days) + 9) // 10] AS p90_days,
    days[-1] AS max_days
FROM (
    SELECT year(date_occ)::INTEGER AS year, crm_cd, count(*) FILTER (delay < 0) AS negative_delays,
        count(*) FILTER (year(date_rptd) > year(date_occ)) AS later_year,
        coalesce(list(delay ORDER BY delay) FILTER (delay >= 0), []) AS days
    FROM (SELECT crm_cd, date_rptd, date_occ, (date_rptd - date_occ)::INTEGER AS delay FROM reports)
    WHERE delay IS NOT NULL GROUP BY 1, 2
)
