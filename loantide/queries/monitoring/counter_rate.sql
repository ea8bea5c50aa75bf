FROM {rates_of_all_metrics}
WHERE metric IN ('ClickHouseProfileEvents_InsertedRows', 'vectorized_kafka_rpc_received_bytes',
                 'vectorized_kafka_handler_requests_completed_total')
