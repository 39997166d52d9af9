SELECT update_id, dr_no,
    row_number() OVER (PARTITION BY dr_no ORDER BY changed_at, update_id)::INTEGER AS version,
    changed_at AS valid_from, valid_to,
    CASE WHEN next_type IS NULL THEN 'current' WHEN next_type = 'withdraw' THEN 'withdrawn'
        ELSE 'superseded' END AS state,
    case_status, date_rptd
FROM (
    SELECT *, lead(changed_at) OVER report AS valid_to, lead(change_type) OVER report AS next_type
    FROM changes WINDOW report AS (PARTITION BY dr_no ORDER BY changed_at, update_id)
)
WHERE change_type != 'withdraw'
