WITH updates AS (
    SELECT update_id, dr_no, changed_at, published_at, count(*) AS deliveries,
        floor((epoch_us(published_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS lag
    FROM incident_updates GROUP BY update_id, dr_no, changed_at, published_at
)
SELECT make_timestamp(epoch_us(published_at))::DATE AS published_date,
    sum(deliveries)::BIGINT AS deliveries, count(*) AS updates,
    count(*) FILTER (lag > 3600) AS late_updates, max(lag) AS max_lag_seconds,
    count(*) FILTER (is_overtaken) AS overtaken
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM updates other WHERE other.dr_no = u.dr_no
            AND other.changed_at > u.changed_at AND other.published_at < u.published_at
    ) AS is_overtaken
    FROM updates u
)
GROUP BY published_date
