-- Alert states under a relation named rules, which the surrounding statement defines.
WITH ticks AS {deployment_ticks}, latest AS {samples_at_ticks}, readings AS (
    SELECT rule_uid, deployment_id, labels, tick, sampled_at IS NOT NULL AND latest.value IS NULL AS failed,
           CASE reading WHEN 'last' THEN latest.value WHEN 'abs' THEN abs(latest.value)
                ELSE if(failed, NULL, rate) END AS value
    FROM rules
    JOIN (SELECT DISTINCT deployment_id, metric, labels FROM metric_samples) series USING (metric)
    JOIN ticks USING (deployment_id)
    LEFT JOIN latest USING (deployment_id, metric, labels, tick)
    LEFT JOIN (FROM {rates_of_all_metrics} WHERE range_seconds = 300) rates USING (deployment_id, metric, labels, tick)
    WHERE reading IN ('last', 'abs', 'rate')
    UNION ALL
    SELECT rule_uid, deployment_id, '', tick, count(sampled_at) > 0, min(value)
    FROM (FROM rules, ticks WHERE reading = 'min') grid
    LEFT JOIN latest USING (deployment_id, metric, tick)
    GROUP BY rule_uid, deployment_id, tick
)
FROM {states_of_readings}
