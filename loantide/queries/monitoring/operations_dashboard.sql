WITH panels (panel, metric, reading, chart) AS (VALUES
    ('broker_bytes', 'vectorized_kafka_rpc_received_bytes', 'rate', true),
    ('broker_requests', 'vectorized_kafka_handler_requests_completed_total', 'rate', true),
    ('memory', 'ClickHouseMetrics_MemoryTracking', 'last', true),
    ('row_counts', 'cdc_postgres_row_count', 'last', true),
    ('row_counts', 'cdc_clickhouse_row_count', 'last', true),
    ('active_queries', 'ClickHouseMetrics_Query', 'last', false),
    ('inserted_total', 'ClickHouseProfileEvents_InsertedRows', 'last', false),
    ('insert_rate', 'ClickHouseProfileEvents_InsertedRows', 'rate', false),
    ('drift', 'cdc_row_count_drift', 'last', false),
    ('lag', 'cdc_replication_lag_seconds', 'last', false),
    ('source_up', 'pg_up', 'last', false),
    ('connector', 'debezium_connector_state', 'last', false)
), readings AS (
    SELECT deployment_id, metric, labels, tick, value, 'last' AS reading FROM {samples_at_ticks} WHERE value IS NOT NULL
    UNION ALL
    SELECT deployment_id, metric, labels, tick, rate, 'rate' FROM {counter_rate} WHERE range_seconds = 60
), shown AS (
    SELECT deployment_id, panel, metric, if(panel = 'connector', '', labels) AS labels, tick, chart, min(value) AS value
    FROM readings JOIN panels USING (metric, reading) JOIN {deployment_ticks} t USING (deployment_id, tick)
    WHERE tick > newest - INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT * EXCLUDE (chart)
FROM shown
QUALIFY chart OR tick = max(tick) OVER (PARTITION BY deployment_id, panel, metric, labels)
