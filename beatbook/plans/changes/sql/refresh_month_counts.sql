SELECT year(date_rptd)::INTEGER AS year, month(date_rptd)::INTEGER AS month, area,
    count(*) FILTER (NOT is_update) AS count_before, count(*) FILTER (is_replaced) AS removed,
    count(*) FILTER (is_update) AS added, count(*) FILTER (NOT is_replaced) AS count_after
FROM (
    SELECT date_rptd, area, false AS is_update, dr_no IN (SELECT dr_no FROM changes) AS is_replaced
    FROM reports
    UNION ALL
    SELECT date_rptd, area, true, false FROM last_changes WHERE change_type != 'withdraw'
)
WHERE date_rptd IS NOT NULL GROUP BY ALL
