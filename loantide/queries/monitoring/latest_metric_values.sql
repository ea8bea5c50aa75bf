SELECT deployment_id, metric, labels, max(s.ts) FILTER (isfinite(s.value)) AS ts,
       arg_max(s.value, s.ts) FILTER (isfinite(s.value)) AS value, max(s.ts) AS last_scraped_at
FROM metric_samples s
GROUP BY ALL
