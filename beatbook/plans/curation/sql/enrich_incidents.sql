SELECT dr_no, date_rptd AS report_date, day_split, victim_descent, zip, income, own.division,
    km AS distance_km
FROM reports
LEFT JOIN point_zips USING (lat, lon)
LEFT JOIN zip_incomes USING (zip)
LEFT JOIN (
    SELECT * FROM station_rows QUALIFY station_id = min(station_id) OVER (PARTITION BY prec)
) own ON own.prec = area
LEFT JOIN distances USING (lat, lon, station_id)
