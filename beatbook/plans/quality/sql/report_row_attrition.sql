SELECT year, count(*) AS incidents, count(vict_descent) AS with_descent,
    count(*) FILTER (geocode_matches > 0) AS geocoded, sum(geocode_matches)::BIGINT AS geocode_pairs,
    count(*) FILTER (is_firearm) AS firearm,
    count(*) FILTER (is_firearm AND is_located) AS firearm_located,
    count(*) FILTER (station_matches > 0) AS assigned, sum(station_matches)::BIGINT AS station_pairs
FROM (
    SELECT *,
        (SELECT count(*) FROM geocode_rows g
            WHERE g.lat = r.lat AND g.lon = r.lon AND r.vict_descent IS NOT NULL) AS geocode_matches,
        (SELECT count(*) FROM sites
            WHERE prec = r.area AND r.is_firearm AND r.is_located) AS station_matches
    FROM reports r
)
GROUP BY year
