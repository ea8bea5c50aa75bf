SELECT deployment_id, date_trunc('hour', polled_at) AS hour_start, count(*) AS polls,
       count(*) FILTER (connector_state = 1) / count(*) AS connector_up_share,
       count(*) FILTER (abs(drift) <= 5) / count(*) AS in_sync_share,
       count(*) FILTER (lag_seconds <= 120) / count(*) AS fresh_share,
       max(abs(drift)) AS peak_drift, max(lag_seconds) AS peak_lag_seconds
FROM {poll_gauges}
GROUP BY ALL
