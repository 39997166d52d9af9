SELECT day_split, count(*) AS crime_total FROM reports WHERE premis_desc = 'STREET'
GROUP BY day_split ORDER BY crime_total DESC, day_split
