SELECT year, area,
    row_number() OVER (PARTITION BY year, area ORDER BY sum(n) DESC, lat, lon)::INTEGER AS rank,
    lat, lon, sum(n)::BIGINT AS incidents,
    sum(n) / sum(sum(n)) OVER (PARTITION BY year, area) AS share,
    first(address ORDER BY n DESC, address) FILTER (address IS NOT NULL) AS location_text
FROM (
    SELECT year, area, lat, lon, location_text AS address, count(*) AS n FROM located
    WHERE year IS NOT NULL AND area IS NOT NULL GROUP BY ALL
)
GROUP BY year, area, lat, lon QUALIFY rank <= 10
