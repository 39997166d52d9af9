SELECT dr_no, date_rptd AS report_date, weapon_used_cd, area, location_text,
    station_id, division, station_location, distance_km
FROM assigned
