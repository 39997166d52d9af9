WITH kept AS (
    SELECT area, date_trunc('month', date_rptd)::DATE AS month_start, dr_no FROM reports
    WHERE area IS NOT NULL AND date_rptd IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM kept
),
counts AS (
    SELECT area, month_start, count(dr_no) AS incidents
    FROM (SELECT * FROM (SELECT DISTINCT area FROM kept), calendar)
    LEFT JOIN kept USING (area, month_start) GROUP BY ALL
)
SELECT *, lag(incidents, 12) OVER months AS year_ago,
    incidents / nullif(lag(incidents, 12) OVER months, 0) AS year_ratio,
    sum(incidents) OVER (months ROWS 11 PRECEDING)::BIGINT AS trailing_total
FROM counts WINDOW months AS (PARTITION BY area ORDER BY month_start)
