SELECT year, case_status, count(*) AS incidents FROM reports GROUP BY ALL
