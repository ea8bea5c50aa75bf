WITH rules AS (FROM alert_rules)
SELECT rule_uid, deployment_id, labels, min(tick) AS fired_at, pending_since,
       arg_max_null(next_tick, tick) AS resolved_at, count(*) AS firing_minutes,
       if(comparison = 'gt', max(value), min(value)) AS worst_value, severity
FROM (
    SELECT *, lead(tick) OVER (PARTITION BY rule_uid, deployment_id, labels ORDER BY tick) AS next_tick
    FROM {states_under_rules}
)
WHERE state = 'firing'
GROUP BY rule_uid, deployment_id, labels, pending_since, comparison, severity
