SELECT dr_no, crm_cd, case_status FROM reports WHERE case_status IN ('ARREST', 'CLOSED')
