SELECT old_status AS from_status, status AS to_status, count(*) AS transitions, count(DISTINCT id) AS loans,
       avg((epoch_us(message_ts) - epoch_us(entered_at)) / 3.6e9) AS mean_stay_hours
FROM (
    SELECT *, lag(message_ts) OVER (PARTITION BY id ORDER BY _version) AS entered_at
    FROM {versions_in_order}
    WHERE is_deleted = 0 AND (was_deleted IS DISTINCT FROM 0 OR status <> old_status)
)
WHERE was_deleted = 0
GROUP BY ALL
