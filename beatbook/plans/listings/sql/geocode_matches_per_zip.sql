SELECT zip, count(*) AS matches FROM reports JOIN geocode_rows USING (lat, lon) GROUP BY zip
