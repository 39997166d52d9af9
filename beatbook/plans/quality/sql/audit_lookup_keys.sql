WITH entries AS (
    SELECT 'geocodes' AS lookup_name, (lat + 0) || ' ' || (lon + 0) AS key, [zip] AS value
    FROM geocode_rows
    UNION ALL SELECT 'zip_income', zip_code, [income::VARCHAR] FROM income_rows
    UNION ALL SELECT 'stations', prec::VARCHAR, [lat2::VARCHAR, lon2::VARCHAR] FROM station_rows
),
keys AS (
    SELECT lookup_name, key, count(*) AS n, count(DISTINCT value) AS variants FROM entries GROUP BY ALL
)
SELECT lookup_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS keyless_rows,
    count(key) AS distinct_keys, count(key) FILTER (n > 1) AS repeated_keys,
    count(key) FILTER (variants > 1) AS conflicting_keys,
    coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_rows_per_key
FROM (SELECT unnest(['geocodes', 'zip_income', 'stations']) AS lookup_name)
LEFT JOIN keys USING (lookup_name) GROUP BY lookup_name
