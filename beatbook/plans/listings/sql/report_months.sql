SELECT dr_no, year, month(date_rptd)::INTEGER AS month FROM reports
