SELECT deployment_id, polled_at,
       last_value(source_count IGNORE NULLS) OVER so_far AS source_rows,
       last_value(target_count IGNORE NULLS) OVER so_far AS target_rows,
       last_value(source_count - target_count IGNORE NULLS) OVER so_far AS drift,
       last_value(
           CASE WHEN lag_probe_ok AND max_updated_at > TIMESTAMP '1970-01-01'
                THEN greatest((epoch_us(polled_at) - epoch_us(max_updated_at)) / 1e6, 0) END IGNORE NULLS
       ) OVER so_far AS lag_seconds,
       connector_state,
       last_value(failed_tasks IGNORE NULLS) OVER so_far AS failed_tasks
FROM {judged_polls}
WINDOW so_far AS (PARTITION BY deployment_id ORDER BY polled_at)
