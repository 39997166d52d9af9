SELECT dr_no, time_occ, premis_desc AS premises FROM reports
