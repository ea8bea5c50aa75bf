WITH incidents AS (SELECT *, coalesce(resolved_at, TIMESTAMP '9999-01-01') AS ended_at FROM {alert_incidents})
SELECT i.rule_uid, i.deployment_id, i.labels, i.fired_at, count(o.fired_at) AS outages,
       min(o.pending_since) AS outage_began_at,
       date_diff('minute', min(o.pending_since), min(i.pending_since)) AS minutes_after_outage
FROM incidents i
LEFT JOIN (FROM incidents WHERE rule_uid = 'connector_down') o
    ON o.deployment_id = i.deployment_id AND o.pending_since < i.ended_at AND i.pending_since < o.ended_at
WHERE i.rule_uid <> 'connector_down'
GROUP BY ALL
