WITH rules (rule_uid, comparison, threshold, for_seconds, no_data_state, error_state, severity) AS (VALUES
    ('row_drift', 'gt', 5e0, 300, 'NoData', 'Error', 'warning'),
    ('replication_lag', 'gt', 120e0, 300, 'NoData', 'Error', 'warning'),
    ('connector_down', 'lt', 1e0, 120, 'Alerting', 'Alerting', 'critical')
), ticks AS (
    SELECT deployment_id, unnest(generate_series(
        date_trunc('minute', min(polled_at) - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE,
        max(polled_at), INTERVAL 1 MINUTE
    )) AS tick
    FROM monitor_polls
    GROUP BY deployment_id
), readings AS (
    SELECT rule_uid, deployment_id, '' AS labels, tick, false AS failed,
           CASE WHEN polled_at <= tick - INTERVAL 5 MINUTE THEN NULL WHEN rule_uid = 'row_drift' THEN abs(drift)
                WHEN rule_uid = 'replication_lag' THEN lag_seconds ELSE connector_state END AS value
    FROM rules, (
        SELECT t.*, g.* EXCLUDE (deployment_id)
        FROM ticks t ASOF LEFT JOIN {poll_gauges} g ON g.deployment_id = t.deployment_id AND polled_at <= tick
    )
)
SELECT deployment_id, rule_uid, tick, value, state, severity FROM {states_of_readings}
