FROM {samples_at_ticks}
WHERE metric IN ('ClickHouseMetrics_MemoryTracking', 'cdc_postgres_row_count', 'cdc_clickhouse_row_count')
