-- Each series' latest sample in the five minutes up to each tick, with a null value if it failed.
SELECT s.deployment_id, metric, labels, tick, ts AS sampled_at, if(isfinite(value), value, NULL) AS value
FROM metric_samples s
JOIN {deployment_ticks} t ON t.deployment_id = s.deployment_id AND ts > tick - INTERVAL 5 MINUTE AND ts <= tick
QUALIFY row_number() OVER (PARTITION BY s.deployment_id, metric, labels, tick ORDER BY ts DESC) = 1
