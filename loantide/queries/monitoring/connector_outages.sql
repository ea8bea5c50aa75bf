-- Unhealthy polls belong to the same outage if the same healthy poll comes next.
SELECT deployment_id, min(polled_at) AS started_at, recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS duration_seconds, count(*) AS polls,
       max(abs(source_count - target_count)) AS peak_drift
FROM (
    SELECT *, min(polled_at) FILTER (connector_state = 1)
                  OVER (PARTITION BY deployment_id ORDER BY polled_at DESC) AS recovered_at
    FROM {judged_polls}
)
WHERE connector_state = 0
GROUP BY deployment_id, recovered_at
