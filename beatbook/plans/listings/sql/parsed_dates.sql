SELECT dr_no, date_rptd, date_occ FROM reports
