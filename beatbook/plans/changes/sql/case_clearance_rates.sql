WITH openings AS (
    SELECT dr_no, nullif(crm_cd, '') AS crm_cd, changed_at AS opened_at, update_id AS opened_by
    FROM changes WHERE change_type = 'new'
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at, update_id) = 1
),
endings AS (
    SELECT dr_no, changed_at AS ended_at, change_type != 'withdraw' AS is_cleared
    FROM changes JOIN openings USING (dr_no)
    WHERE (change_type = 'withdraw' OR case_status IN ('ARREST', 'CLOSED'))
        AND (changed_at > opened_at OR changed_at = opened_at AND update_id >= opened_by)
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at, update_id) = 1
),
followed AS (
    SELECT crm_cd, is_cleared,
        (epoch_us(coalesce(ended_at, (SELECT max(changed_at) FROM changes))) - epoch_us(opened_at))
            // 86400000000 AS days
    FROM openings LEFT JOIN endings USING (dr_no)
),
daily AS (
    SELECT crm_cd, day, count(*) AS cases, count(*) FILTER (days >= day) AS still_open,
        count(*) FILTER (days = day AND is_cleared) AS cleared
    FROM followed, range(30) calendar (day) GROUP BY ALL
)
SELECT crm_cd, within_days, cases, sum(cleared)::BIGINT AS cleared,
    1 - product(1 - cleared / greatest(still_open, 1)) AS cleared_share
FROM daily JOIN (VALUES (1), (7), (30)) spans (within_days) ON day < within_days GROUP BY ALL
