SELECT dr_no, lat, lon, station_id, division, distance_km
FROM located JOIN distances USING (lat, lon)
QUALIFY distance_km = min(distance_km) OVER (PARTITION BY dr_no)
