SELECT dr_no, time_occ, crm_cd FROM reports WHERE premis_desc = 'STREET'
