SELECT dr_no, date_rptd, vict_descent FROM reports WHERE year = 2015 AND vict_descent IS NOT NULL
