SELECT income_end, dr_no, date_rptd AS report_date, vict_descent, lat, lon
FROM reports JOIN (
    SELECT DISTINCT income_end, lat, lon FROM geocode_rows JOIN extreme_incomes ON zip = zip_code
) USING (lat, lon)
