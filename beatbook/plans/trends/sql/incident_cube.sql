SELECT grouping(year, area, day_split)::INTEGER AS rolled_up, year, area, day_split,
    count(*) AS incidents, count(*) FILTER (is_firearm) AS firearm_incidents,
    count(DISTINCT dr_no) AS distinct_reports
FROM reports GROUP BY CUBE (year, area, day_split) HAVING count(*) > 0
