-- Alert states from relations named readings and rules, which the surrounding statement defines.
WITH judged AS (
    SELECT *, CASE WHEN value IS NULL THEN if(failed, error_state, no_data_state) = 'Alerting'
                   WHEN comparison = 'gt' THEN value > threshold ELSE value < threshold END AS breached
    FROM readings JOIN rules USING (rule_uid)
    WHERE comparison IN ('gt', 'lt')
), numbered AS (
    SELECT *, count(*) FILTER (NOT breached) OVER (PARTITION BY rule_uid, deployment_id, labels ORDER BY tick) AS calm
    FROM judged
), timed AS (
    SELECT *, min(tick) FILTER (breached) OVER (PARTITION BY rule_uid, deployment_id, labels, calm) AS pending_since
    FROM numbered
)
SELECT *, CASE WHEN breached THEN if(epoch(tick - pending_since) >= for_seconds, 'firing', 'pending')
               WHEN value IS NOT NULL THEN 'inactive' WHEN failed THEN 'Error' ELSE 'NoData' END AS state
FROM timed
