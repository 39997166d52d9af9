WITH shaped AS (
    SELECT *,
        regexp_full_match(
            IF(line_no = 1, regexp_replace(raw_line, '^\x{FEFF}', ''), raw_line) || ',',
            '(("([^"]|"")*"|[^",]*),){23}') AS well_formed,
        [IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM extract_lines
),
keyed AS (
    SELECT *, fields[2] AS reported, fields[3] AS occurred,
        bool_or(line_no = 1 AND well_formed) OVER (PARTITION BY file_name) AS header_ok
    FROM shaped
),
judged AS (
    SELECT file_name, CASE
        WHEN line_no = 1 OR regexp_full_match(raw_line, ' *') THEN NULL
        WHEN NOT header_ok THEN 'bad_header'
        WHEN NOT well_formed THEN 'bad_shape'
        WHEN NOT regexp_full_match(fields[1], '\d{1,18}') THEN 'bad_id'
        WHEN read_date(reported) IS NULL OR read_date(occurred) IS NULL THEN 'bad_date'
        ELSE 'loaded' END AS outcome
    FROM keyed
)
SELECT file_name, count(outcome) AS data_lines,
    count(*) FILTER (outcome = 'loaded') AS loaded,
    count(*) FILTER (outcome = 'bad_header') AS bad_header,
    count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
    count(*) FILTER (outcome = 'bad_id') AS bad_id,
    count(*) FILTER (outcome = 'bad_date') AS bad_date
FROM judged GROUP BY file_name
