-- One- and five-minute rates of every series, each window sorted and worked out by itself.
WITH near AS (
    SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(6))) AS tick
    FROM (SELECT DISTINCT *, unnest([60, 300]) AS range_seconds FROM metric_samples WHERE isfinite(value))
), members AS (
    SELECT *, lag(value) OVER (PARTITION BY deployment_id, metric, labels, range_seconds, tick ORDER BY ts) AS before
    FROM near
    WHERE ts > tick - to_seconds(range_seconds) AND ts <= tick
), windows AS (
    SELECT deployment_id, metric, labels, range_seconds, tick, count(*)::INT AS samples,
           sum(if(value < before, value, value - before) ORDER BY ts) AS increase, arg_min(value, ts) AS opening,
           (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span, span / (samples - 1) AS spacing,
           (epoch_us(min(ts)) - epoch_us(tick - to_seconds(range_seconds))) / 1e6 AS to_first,
           (epoch_us(tick) - epoch_us(max(ts))) / 1e6 AS from_last
    FROM members
    GROUP BY deployment_id, metric, labels, range_seconds, tick
    HAVING samples >= 2
), edges AS (
    SELECT *, if(from_last >= 1.1e0 * spacing, spacing / 2, from_last) AS tail,
           least(if(to_first >= 1.1e0 * spacing, spacing / 2, to_first),
                 if(increase > 0 AND opening >= 0, span * opening / increase, NULL)) AS head
    FROM windows
)
SELECT deployment_id, metric, labels, range_seconds, tick, samples,
       increase * (span + head + tail) / span / range_seconds AS rate
FROM edges
