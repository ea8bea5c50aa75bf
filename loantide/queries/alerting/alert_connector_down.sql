WITH rules (rule_uid, metric, reading, comparison, threshold, for_seconds, no_data_state, error_state, severity) AS (
    VALUES ('down', 'debezium_connector_state', 'min', 'lt', 1e0, 120, 'Alerting', 'Alerting', 'critical')
)
SELECT deployment_id, tick, value, state, severity FROM {states_under_rules}
