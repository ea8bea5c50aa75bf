WITH problems AS {reconcile_rows}
SELECT source_count, target_count, drift,
       (SELECT count(*) FROM problems WHERE problem = 'missing_in_target') AS missing_in_target,
       (SELECT count(*) FROM problems WHERE problem = 'missing_in_source') AS missing_in_source, lag_seconds
FROM {reconcile_source_target}
