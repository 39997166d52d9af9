WITH addressed AS MATERIALIZED (
    SELECT row_number() OVER () AS id, dr_no, lat, lon, is_located,
        nullif(trim(regexp_replace(location_text, ' +', ' ', 'g'), ' '), '') AS address
    FROM reports
),
guesses (id, method, lat, lon) AS (
    SELECT id, 'swapped', lon, lat FROM addressed
    UNION ALL SELECT id, 'lost_sign', lat, -lon FROM addressed
    UNION ALL SELECT id, 'lost_decimal_point', lat / 10 ** range, lon FROM addressed, range(1, 7)
    UNION ALL SELECT id, 'lost_decimal_point', lat, lon / 10 ** range FROM addressed, range(1, 7)
),
usual AS (
    SELECT address, lat, lon FROM addressed WHERE is_located GROUP BY address, lat, lon
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY address)
),
offers AS (
    SELECT * FROM guesses SEMI JOIN geocode_rows USING (lat, lon)
    WHERE lat > 0 AND lat <= 90 AND lon >= -180 AND lon < 0
    UNION ALL SELECT id, 'same_address', usual.lat, usual.lon FROM addressed JOIN usual USING (address)
)
SELECT dr_no, a.lat AS filed_lat, a.lon AS filed_lon, method, o.lat, o.lon
FROM addressed a LEFT JOIN offers o USING (id) WHERE NOT is_located
QUALIFY row_number() OVER (PARTITION BY id ORDER BY method = 'same_address', method, o.lat, o.lon) = 1
