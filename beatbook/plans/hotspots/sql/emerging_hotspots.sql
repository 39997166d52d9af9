WITH kept AS (SELECT cell_y, cell_x, year(date_occ) AS y, dr_no FROM mapped WHERE date_occ IS NOT NULL),
counts AS (
    SELECT cell_y, cell_x, y, count(dr_no) AS n
    FROM (SELECT * FROM (SELECT DISTINCT cell_y, cell_x FROM kept), (SELECT DISTINCT y FROM kept))
    LEFT JOIN kept USING (cell_y, cell_x, y) GROUP BY ALL
),
scores AS (
    SELECT cell_y, cell_x, sum(IF(a.y < b.y, sign(b.n - a.n), 0))::INTEGER AS trend_score
    FROM counts a JOIN counts b USING (cell_y, cell_x) GROUP BY ALL
)
SELECT cell_y, cell_x, sum(n)::BIGINT AS incidents, arg_max(n, y) AS latest_incidents, trend_score,
    CASE WHEN trend_score > count(*) * (count(*) - 1) / 4 THEN 'rising'
        WHEN trend_score < -count(*) * (count(*) - 1) / 4 THEN 'falling' ELSE 'steady' END AS direction
FROM counts JOIN scores USING (cell_y, cell_x) GROUP BY cell_y, cell_x, trend_score
