WITH texts AS (
    SELECT *, read_date(date_rptd) AS reported,
        list_value(*COLUMNS(* EXCLUDE (source_extract, dr_no))) AS fields
    FROM raw
)
SELECT dr_no, source_extract, reported AS date_rptd, weapon_used_cd, case_status,
    read_double(lat) AS lat, read_double(lon) AS lon,
    count(*) OVER report AS copies, count(DISTINCT fields) OVER report AS versions
FROM texts
WINDOW report AS (PARTITION BY dr_no)
QUALIFY row_number() OVER (
    PARTITION BY dr_no ORDER BY source_extract DESC, reported DESC NULLS LAST, fields) = 1
