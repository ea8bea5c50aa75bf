WITH rules (rule_uid, metric, reading, comparison, threshold, for_seconds, no_data_state, error_state, severity) AS (
    VALUES ('lag', 'cdc_replication_lag_seconds', 'last', 'gt', 120e0, 300, 'NoData', 'Error', 'warning')
)
SELECT deployment_id, labels, tick, value, state, severity FROM {states_under_rules}
