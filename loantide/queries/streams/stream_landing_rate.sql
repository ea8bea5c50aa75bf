SELECT tick, count(*) FILTER (outcome = 'accepted') AS landed, count(*) FILTER (outcome = 'tombstone') AS tombstones,
       count(*) - landed - tombstones AS rejected, sum(coalesce(strlen(message_value), 0))::BIGINT AS value_bytes,
       landed / 300 AS rows_per_second
FROM (
    SELECT *, date_trunc('minute', message_ts) + to_minutes(unnest(range(6))) AS tick
    FROM (SELECT DISTINCT * FROM {judged_messages})
)
WHERE message_ts > tick - INTERVAL 5 MINUTE AND message_ts <= tick
GROUP BY tick
