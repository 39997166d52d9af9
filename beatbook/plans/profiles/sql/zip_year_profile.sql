SELECT zip, year, count(*) AS incidents,
    count(*) FILTER (premis_desc = 'STREET') AS street_incidents,
    count(*) FILTER (day_split = 'night') AS night_incidents,
    count(*) FILTER (is_firearm) AS firearm_incidents, income,
    rank() OVER (PARTITION BY year ORDER BY count(*) DESC)::INTEGER AS rank
FROM reports JOIN point_zips USING (lat, lon) LEFT JOIN zip_incomes USING (zip)
WHERE year IS NOT NULL GROUP BY zip, year, income
