SELECT source_count, target_count, source_count - target_count AS drift, newest_update,
       if(newest_update IS NULL, NULL, greatest(epoch(TIMESTAMP '2026-07-01' - newest_update), 0)) AS lag_seconds
FROM (
    SELECT (SELECT count(*) FROM source_loans) AS source_count, count(*) AS target_count,
           max(source_updated_at) FILTER (source_updated_at > TIMESTAMP '1970-01-01') AS newest_update
    FROM {live_loans}
)
