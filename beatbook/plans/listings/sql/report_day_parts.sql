SELECT dr_no, time_occ, day_split FROM reports
