WITH banded AS (
    SELECT DISTINCT *,
           CASE metric
               WHEN 'cdc_row_count_drift' THEN if(value >= 6, 'red', if(value >= 3, 'orange', 'green'))
               WHEN 'cdc_replication_lag_seconds' THEN if(value >= 120, 'red', if(value >= 60, 'orange', 'green'))
               ELSE if(value >= 1, 'green', 'red') END AS band,
           CASE WHEN metric LIKE 'cdc%' THEN NULL WHEN value = 0 THEN 'DOWN'
                WHEN value = 1 THEN if(metric = 'pg_up', 'UP', 'RUNNING') END AS caption
    FROM metric_samples
    WHERE isfinite(value)
      AND metric IN ('cdc_row_count_drift', 'cdc_replication_lag_seconds', 'debezium_connector_state', 'pg_up')
)
SELECT deployment_id, metric, labels, value, band, caption,
       count(*) FILTER (band = 'green') OVER series AS green_samples,
       count(*) FILTER (band = 'orange') OVER series AS orange_samples,
       count(*) FILTER (band = 'red') OVER series AS red_samples
FROM banded
WINDOW series AS (PARTITION BY deployment_id, metric, labels)
QUALIFY ts = max(ts) OVER series
