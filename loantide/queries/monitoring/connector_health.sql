SELECT deployment_id, polled_at, json_type(status) IS NOT DISTINCT FROM 'OBJECT' AS reachable,
       if(reachable AND (status ->> '$.connector.state') = 'RUNNING' AND len(tasks) > 0
          AND len(list_filter(tasks, lambda task: (task ->> 'state') = 'RUNNING')) = len(tasks),
          1, 0) AS connector_state,
       if(reachable, len(list_filter(tasks, lambda task: (task ->> 'state') = 'FAILED')), NULL)::INT AS failed_tasks
FROM (
    SELECT *, CASE WHEN json_valid(status_json) THEN status_json::JSON END AS status,
           json_extract(status, '$.tasks[*]') AS tasks
    FROM (SELECT DISTINCT * FROM monitor_polls)
)
