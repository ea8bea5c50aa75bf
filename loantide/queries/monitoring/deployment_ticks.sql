-- The whole minutes from each deployment's earliest to its latest sample.
SELECT deployment_id, max(ts) AS newest, unnest(generate_series(
    date_trunc('minute', min(ts) - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE, max(ts), INTERVAL 1 MINUTE
)) AS tick
FROM metric_samples
GROUP BY deployment_id
