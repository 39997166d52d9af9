SELECT area, crm_cd, count(*) AS incidents FROM reports GROUP BY ALL
