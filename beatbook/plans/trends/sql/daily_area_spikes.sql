WITH days AS (
    SELECT area, date_occ AS occurred_date, count(*) AS incidents FROM reports
    WHERE area IS NOT NULL AND date_occ IS NOT NULL GROUP BY ALL
)
SELECT *, 28 * incidents / nullif(prior_incidents, 0) AS ratio
FROM (
    SELECT *, (SELECT coalesce(sum(incidents), 0)::BIGINT FROM days earlier WHERE earlier.area = d.area
        AND d.occurred_date - earlier.occurred_date BETWEEN 1 AND 28) AS prior_incidents
    FROM days d WHERE incidents >= 4 AND occurred_date - (SELECT min(occurred_date) FROM days) >= 28
)
WHERE 28 * incidents >= 3 * prior_incidents
