SELECT area, date_rptd, dr_no FROM reports WHERE area IS NOT NULL
QUALIFY date_rptd = min(date_rptd) OVER (PARTITION BY area)
