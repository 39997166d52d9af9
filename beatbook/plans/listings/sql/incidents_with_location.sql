SELECT dr_no, lat, lon FROM located
