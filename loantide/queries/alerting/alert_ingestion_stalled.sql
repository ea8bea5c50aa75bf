WITH rules (rule_uid, metric, reading, comparison, threshold, for_seconds, no_data_state, error_state, severity) AS (
    VALUES ('stall', 'ClickHouseProfileEvents_InsertedRows', 'rate', 'lt', 1e-4, 300, 'NoData', 'Error', 'warning')
)
SELECT deployment_id, labels, tick, value, state, severity FROM {states_under_rules}
