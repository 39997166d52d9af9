SELECT dr_no AS report_number, crm_cd_desc AS offence, location_text AS address,
    case_status = 'OPEN' AS is_open
FROM reports
