WITH cells AS (
    FROM (SELECT * REPLACE (dr_no::VARCHAR AS dr_no) FROM raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE source_extract)))
),
profiles AS (
    SELECT source_extract, column_name, sum(n) AS row_count, sum(n) FILTER (cell IS NULL) AS missing,
        count(cell) AS distinct_values, max(n) FILTER (cell IS NOT NULL) AS top_count,
        max(length(cell)) AS max_length,
        sum(n) FILTER (cell IS NOT NULL AND CASE
            WHEN column_name IN ('date_rptd', 'date_occ') THEN read_date(cell) IS NULL
            WHEN column_name IN ('area', 'vict_age') THEN read_int(cell) IS NULL
            WHEN column_name IN ('lat', 'lon') THEN read_double(cell) IS NULL END) AS unreadable
    FROM (SELECT source_extract, column_name, cell, count(*) AS n FROM cells GROUP BY ALL)
    GROUP BY source_extract, column_name
)
SELECT source_extract, column_name, coalesce(row_count, 0)::BIGINT AS row_count,
    coalesce(missing, 0)::BIGINT AS missing, coalesce(distinct_values, 0) AS distinct_values,
    coalesce(top_count, 0) AS top_count, coalesce(max_length, 0)::INTEGER AS max_length,
    coalesce(unreadable, 0)::BIGINT AS unreadable
FROM (SELECT unnest(['archive', 'current']) AS source_extract, column_name
    FROM (DESCRIBE incidents_archive))
LEFT JOIN profiles USING (source_extract, column_name)
