SELECT area, rpt_dist_no, count(*) AS incidents,
    row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, rpt_dist_no)::INTEGER AS rank
FROM reports WHERE area IS NOT NULL AND rpt_dist_no IS NOT NULL
GROUP BY area, rpt_dist_no QUALIFY rank <= 3
