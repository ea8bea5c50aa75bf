SELECT deployment_id, polled_at,
       max(polled_at) FILTER (source_count IS NOT NULL AND target_count IS NOT NULL AND lag_probe_ok AND reachable)
           OVER (PARTITION BY deployment_id ORDER BY polled_at) AS last_success_at,
       (epoch_us(polled_at) - epoch_us(last_success_at)) / 1e6 AS seconds_since_success
FROM {judged_polls}
