SELECT date_occ AS occurred_date, time_occ, crm_cd, lat, lon, vict_age, vict_sex,
    count(DISTINCT dr_no) AS distinct_reports, min(dr_no) AS first_dr_no, max(dr_no) AS last_dr_no
FROM located WHERE date_occ IS NOT NULL AND time_occ IS NOT NULL AND crm_cd IS NOT NULL
GROUP BY ALL HAVING distinct_reports > 1
