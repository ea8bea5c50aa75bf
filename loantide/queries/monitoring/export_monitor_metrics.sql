SELECT deployment_id, metric, labels, polled_at AS ts, value
FROM (SELECT DISTINCT deployment_id, polled_at, 'connector="' || connector || '"' AS named FROM monitor_polls) p
JOIN {poll_gauges} g USING (deployment_id, polled_at)
JOIN {poll_error_totals} e USING (deployment_id, polled_at)
JOIN {last_successful_poll} s USING (deployment_id, polled_at),
LATERAL (VALUES
    ('cdc_postgres_row_count', '', source_rows::DOUBLE),
    ('cdc_clickhouse_row_count', '', target_rows),
    ('cdc_row_count_drift', '', drift),
    ('cdc_replication_lag_seconds', '', lag_seconds),
    ('debezium_connector_state', named, connector_state),
    ('debezium_connector_failed_tasks', named, failed_tasks),
    ('cdc_monitor_scrape_errors_total', 'source="postgres"', nullif(source_errors, 0)),
    ('cdc_monitor_scrape_errors_total', 'source="clickhouse"', nullif(target_errors, 0)),
    ('cdc_monitor_scrape_errors_total', 'source="clickhouse_lag"', nullif(lag_errors, 0)),
    ('cdc_monitor_scrape_errors_total', 'source="debezium"', nullif(connector_errors, 0)),
    ('cdc_monitor_last_success_timestamp_seconds', '', epoch_us(last_success_at) / 1e6)
) AS samples (metric, labels, value)
WHERE value IS NOT NULL
