SELECT g.*, source_errors + target_errors + lag_errors + connector_errors AS probe_errors, last_success_at
FROM {poll_gauges} g
JOIN {poll_error_totals} e USING (deployment_id, polled_at)
JOIN {last_successful_poll} s USING (deployment_id, polled_at)
QUALIFY polled_at = max(polled_at) OVER (PARTITION BY deployment_id)
