SELECT source_extract, dr_no, concat_ws(',',
    IF(read_date(date_rptd) IS NULL, 'bad_report_date', NULL),
    IF(read_date(date_occ) IS NULL, 'bad_occurrence_date', NULL),
    IF(read_date(date_rptd) < read_date(date_occ), 'reported_early', NULL),
    IF(regexp_full_match(time_occ, '\d\d[0-5]\d') AND time_occ < '24', NULL, 'bad_time'),
    IF(list_contains(precincts, read_int(area)), NULL, 'unknown_area'),
    IF(vict_age IS NULL OR read_int(vict_age) BETWEEN 0 AND 120, NULL, 'bad_age'),
    IF(vict_descent IS NULL OR label IS NOT NULL, NULL, 'unknown_descent'),
    IF(read_double(lat) > 0 AND read_double(lat) <= 90
        AND read_double(lon) >= -180 AND read_double(lon) < 0, NULL, 'not_located')) AS problems
FROM raw LEFT JOIN descent_labels ON code = vict_descent,
    (SELECT list(prec) AS precincts FROM station_rows)
WHERE problems != ''
