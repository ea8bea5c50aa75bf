WITH ticks AS (
    SELECT max(message_ts) AS newest, unnest(generate_series(
        date_trunc('minute', min(message_ts) - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE, newest, INTERVAL 1 MINUTE
    )) AS tick
    FROM loan_versions
), covered AS (
    FROM (SELECT message_ts, date_trunc('minute', message_ts) + to_minutes(unnest(range(6))) AS tick FROM loan_versions)
    WHERE message_ts > tick - INTERVAL 5 MINUTE AND message_ts <= tick
), breaches AS (
    SELECT tick, newest, tick - to_minutes(row_number() OVER (ORDER BY tick)) AS run
    FROM ticks ANTI JOIN covered USING (tick)
)
SELECT min(tick) AS pending_since, min(tick) + INTERVAL 5 MINUTE AS fired_at,
       CASE WHEN max(tick) + INTERVAL 1 MINUTE <= newest THEN max(tick) + INTERVAL 1 MINUTE END AS resolved_at,
       count(*) - 5 AS firing_minutes
FROM breaches
GROUP BY run, newest
HAVING count(*) >= 6
