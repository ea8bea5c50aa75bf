SELECT deployment_id, polled_at,
       count(*) FILTER (source_count IS NULL) OVER so_far AS source_errors,
       count(*) FILTER (target_count IS NULL) OVER so_far AS target_errors,
       count(*) FILTER (NOT lag_probe_ok) OVER so_far AS lag_errors,
       count(*) FILTER (NOT reachable) OVER so_far AS connector_errors
FROM {judged_polls}
WINDOW so_far AS (PARTITION BY deployment_id ORDER BY polled_at)
