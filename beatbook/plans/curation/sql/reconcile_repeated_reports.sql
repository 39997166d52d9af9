WITH grouped AS (
    SELECT dr_no, count(*) FILTER (source_extract = 'archive') AS archive_rows,
        count(*) FILTER (source_extract = 'current') AS current_rows, list(DISTINCT fields) AS seen
    FROM (SELECT source_extract, dr_no,
        list_value(*COLUMNS(* EXCLUDE (source_extract, dr_no))) AS fields FROM raw)
    GROUP BY dr_no HAVING count(*) > 1
),
header AS (SELECT list(column_name)[2:] AS names FROM (DESCRIBE incidents_archive))
SELECT dr_no, archive_rows, current_rows, len(seen) AS versions,
    nullif(array_to_string([names[i] FOR i IN range(1, 23)
        IF len(list_distinct([coalesce(fields[i], '') FOR fields IN seen])) > 1], ','), '')
        AS differing_columns
FROM grouped, header
