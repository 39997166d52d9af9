SELECT dr_no, vict_descent, victim_descent FROM reports
