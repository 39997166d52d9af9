SELECT lat, lon, count(*) AS incidents, station_id, division, distance_km
FROM located JOIN (
    FROM distances QUALIFY distance_km = min(distance_km) OVER (PARTITION BY lat, lon)
) USING (lat, lon)
GROUP BY ALL
