SELECT area, avg(date_rptd - date_occ) AS mean_days, count(*) AS incidents FROM reports GROUP BY area
