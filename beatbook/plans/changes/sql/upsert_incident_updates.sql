SELECT dr_no, date_rptd, area, weapon_used_cd, case_status, lat, lon, NULL::BIGINT AS update_id
FROM reports WHERE dr_no NOT IN (SELECT dr_no FROM changes)
UNION ALL
SELECT dr_no, date_rptd, area, weapon_used_cd, case_status, lat, lon, update_id
FROM last_changes WHERE change_type != 'withdraw'
