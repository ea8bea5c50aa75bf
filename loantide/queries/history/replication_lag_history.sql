WITH ticks AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(message_ts) - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR, max(message_ts), INTERVAL 1 HOUR
    )) AS tick
    FROM loan_versions
), states AS (
    SELECT tick, count(*) AS n,
           max(source_updated_at) FILTER (source_updated_at > TIMESTAMP '1970-01-01') AS newest_update
    FROM ticks JOIN {deciding_versions} v ON message_ts <= tick AND tick < displaced_at
    GROUP BY tick
)
SELECT tick, coalesce(n, 0) AS target_count, newest_update,
       if(newest_update IS NULL, NULL, greatest(epoch(tick - newest_update), 0)) AS lag_seconds
FROM ticks LEFT JOIN states USING (tick)
