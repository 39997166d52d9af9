SELECT premis_desc, crm_cd, count(*) AS incidents,
    row_number() OVER (PARTITION BY premis_desc ORDER BY count(*) DESC, crm_cd)::INTEGER AS rank
FROM reports WHERE premis_desc IS NOT NULL AND crm_cd IS NOT NULL
GROUP BY premis_desc, crm_cd QUALIFY rank <= 3
