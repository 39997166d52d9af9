WITH raw AS (
    SELECT 'archive' AS source_extract, dr_no, nullif(COLUMNS(* EXCLUDE dr_no), '')
    FROM incidents_archive
    UNION ALL
    SELECT 'current', dr_no, nullif(COLUMNS(* EXCLUDE dr_no), '') FROM incidents_current
),
curated AS (
    SELECT * REPLACE (
        read_date(date_rptd) AS date_rptd, read_date(date_occ) AS date_occ,
        read_int(vict_age) AS vict_age, read_double(lat) AS lat, read_double(lon) AS lon)
    FROM raw
),
-- The descent codes and their published labels.
descent_labels (code, label) AS (
    VALUES ('A', 'Other Asian'), ('B', 'Black'), ('C', 'Chinese'), ('D', 'Cambodian'),
        ('F', 'Filipino'), ('G', 'Guamanian'), ('H', 'Hispanic/Latin/Mexican'),
        ('I', 'American Indian/Alaskan Native'), ('J', 'Japanese'), ('K', 'Korean'),
        ('L', 'Laotian'), ('O', 'Other'), ('P', 'Pacific Islander'), ('S', 'Samoan'),
        ('U', 'Hawaiian'), ('V', 'Vietnamese'), ('W', 'White'), ('X', 'Unknown'),
        ('Z', 'Asian Indian')
),
reports AS (
    SELECT curated.* REPLACE (read_int(area) AS area),
        year(date_rptd)::INTEGER AS year,
        coalesce(weapon_used_cd LIKE '1__', false) AS is_firearm,
        coalesce(lat > 0 AND lat <= 90 AND lon >= -180 AND lon < 0, false) AS is_located,
        CASE WHEN time_occ >= '2100' THEN 'night' WHEN time_occ >= '1700' THEN 'evening'
            WHEN time_occ >= '1200' THEN 'afternoon' WHEN time_occ >= '0500' THEN 'morning'
            ELSE 'night' END AS day_split,
        CASE WHEN regexp_full_match(time_occ, '\d\d[0-5]\d') AND time_occ < '24'
            THEN time_occ END AS clock_time,
        coalesce(label, vict_descent) AS victim_descent
    FROM curated LEFT JOIN descent_labels ON code = vict_descent
),
located AS (SELECT * FROM reports WHERE is_located),
firearms AS (SELECT * FROM located WHERE is_firearm),
mapped AS (
    SELECT *, try_cast(floor(round(lat * 1000000) / 5000) AS INTEGER) AS cell_y,
        try_cast(floor(round(lon * 1000000) / 5000) AS INTEGER) AS cell_x
    FROM located
),
changes AS (
    SELECT * REPLACE (
        read_date(date_rptd) AS date_rptd, read_int(area) AS area, read_double(lat) AS lat,
        read_double(lon) AS lon, nullif(weapon_used_cd, '') AS weapon_used_cd,
        nullif(case_status, '') AS case_status)
    FROM (SELECT DISTINCT * FROM incident_updates)
),
last_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at DESC, update_id DESC) = 1
),
geocode_rows AS (
    SELECT read_double(lat) AS lat, read_double(lon) AS lon, nullif(zipcode, '') AS zipcode,
        nullif(split_part(zipcode, '-', 1), '') AS zip
    FROM geocodes
),
point_zips AS (
    SELECT lat, lon, min(zip) AS zip FROM geocode_rows WHERE zip IS NOT NULL GROUP BY lat, lon
),
income_rows AS (
    SELECT nullif(zip_code, '') AS zip_code, nullif(estimated_median_income, '') AS income_text,
        read_int(digits) AS income
    FROM (SELECT *, regexp_replace(estimated_median_income, '[$,]', '', 'g') AS digits FROM zip_income)
),
zip_incomes AS (
    SELECT zip_code AS zip, max(income) AS income FROM income_rows
    WHERE zip_code IS NOT NULL AND income IS NOT NULL GROUP BY zip_code
),
extreme_incomes AS (
    SELECT income_end, zip_code, income, row_number() OVER (
        PARTITION BY income_end ORDER BY direction * income::BIGINT, zip_code NULLS LAST)::INTEGER AS rank
    FROM income_rows, (VALUES ('lowest', 1), ('highest', -1)) ends (income_end, direction)
    WHERE income IS NOT NULL QUALIFY rank <= 3
),
extreme_pairs AS (
    SELECT * FROM reports JOIN geocode_rows USING (lat, lon)
    JOIN (SELECT DISTINCT income_end, zip_code AS zip FROM extreme_incomes) USING (zip)
),
station_rows AS (
    SELECT station_id, read_int(prec) AS prec, nullif(division, '') AS division,
        nullif(location_text, '') AS station_location, read_double(y) AS lat2, read_double(x) AS lon2
    FROM stations
),
sites AS (SELECT * FROM station_rows WHERE lat2 > 0 AND lat2 <= 90 AND lon2 >= -180 AND lon2 < 0),
distances AS MATERIALIZED (
    SELECT *, km::FLOAT AS distance_km
    FROM (SELECT *, {geodesic_km} AS km FROM (SELECT DISTINCT lat, lon FROM located), sites)
),
assigned AS (SELECT * FROM firearms JOIN distances USING (lat, lon) WHERE prec = area),
nearest AS (
    SELECT * FROM firearms JOIN distances USING (lat, lon)
    QUALIFY distance_km = min(distance_km) OVER (PARTITION BY dr_no)
)
