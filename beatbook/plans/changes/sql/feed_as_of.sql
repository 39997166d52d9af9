WITH timeline AS (
    SELECT *, count(*) FILTER (change_type != 'withdraw') OVER report AS versions_so_far,
        lead(changed_at) OVER report AS next_changed_at
    FROM (SELECT DISTINCT * FROM incident_updates)
    WINDOW report AS (PARTITION BY dr_no ORDER BY changed_at, update_id)
),
deciding AS (
    SELECT * FROM timeline WHERE epoch_us(changed_at) <= epoch_us(TIMESTAMP '2024-03-01')
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at DESC, update_id DESC) = 1
),
standing AS (
    SELECT dr_no,
        nullif(COLUMNS(* EXCLUDE (dr_no, update_id, change_type, changed_at, published_at,
            versions_so_far, next_changed_at)), ''),
        update_id, versions_so_far::INTEGER AS version, changed_at AS valid_from,
        next_changed_at AS valid_to
    FROM deciding WHERE change_type != 'withdraw'
)
SELECT * REPLACE (
    read_date(date_rptd) AS date_rptd, read_date(date_occ) AS date_occ,
    read_int(vict_age) AS vict_age, read_double(lat) AS lat, read_double(lon) AS lon)
FROM standing
