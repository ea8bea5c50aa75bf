SELECT deployment_id, tick, min(value) AS min_state, count(*) AS reporting, count(*) FILTER (value < 1) AS down
FROM {samples_at_ticks}
WHERE metric = 'debezium_connector_state' AND value IS NOT NULL
GROUP BY ALL
