FROM (SELECT DISTINCT * FROM monitor_polls) p JOIN {connector_health} h USING (deployment_id, polled_at)
