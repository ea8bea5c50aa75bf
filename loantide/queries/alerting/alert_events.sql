SELECT deployment_id, folder, title, tick, if(bool_or(is_firing), 'firing', 'resolved') AS status,
       count(*) FILTER (is_firing AND NOT was_firing) AS fired,
       count(*) FILTER (was_firing AND NOT is_firing) AS resolved, count(*) FILTER (is_firing) AS firing
FROM (
    SELECT *, state = 'firing' AS is_firing,
           lag(is_firing, 1, false) OVER (PARTITION BY rule_uid, deployment_id, labels ORDER BY tick) AS was_firing
    FROM {evaluate_alert_rules} s JOIN alert_rules USING (rule_uid)
)
GROUP BY deployment_id, folder, title, tick
HAVING fired + resolved > 0
