SELECT dr_no, area, vict_age, lat, lon FROM reports
