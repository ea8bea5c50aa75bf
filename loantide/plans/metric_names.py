"""Metric names, as published by the monitor and the monitored servers."""

# Published by the monitor.
SOURCE_ROWS = "cdc_postgres_row_count"
TARGET_ROWS = "cdc_clickhouse_row_count"
DRIFT = "cdc_row_count_drift"
LAG = "cdc_replication_lag_seconds"
CONNECTOR_STATE = "debezium_connector_state"
FAILED_TASKS = "debezium_connector_failed_tasks"
PROBE_ERRORS = "cdc_monitor_scrape_errors_total"
LAST_SUCCESS = "cdc_monitor_last_success_timestamp_seconds"

# Source database and warehouse gauges.
SOURCE_UP = "pg_up"
MEMORY = "ClickHouseMetrics_MemoryTracking"
ACTIVE_QUERIES = "ClickHouseMetrics_Query"

# Warehouse and broker counters.
INSERTED_ROWS = "ClickHouseProfileEvents_InsertedRows"
BROKER_BYTES = "vectorized_kafka_rpc_received_bytes"
BROKER_REQUESTS = "vectorized_kafka_handler_requests_completed_total"

COUNTERS = (INSERTED_ROWS, BROKER_BYTES, BROKER_REQUESTS)
