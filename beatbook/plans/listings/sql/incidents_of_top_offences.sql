SELECT crm_cd, dr_no FROM reports WHERE crm_cd IN (
    SELECT crm_cd FROM reports WHERE crm_cd IS NOT NULL
    GROUP BY crm_cd ORDER BY count(*) DESC, crm_cd LIMIT 3
)
