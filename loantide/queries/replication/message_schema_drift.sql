WITH expected AS (
    SELECT unnest(['id', 'funded_amount', 'loan_amount', 'posted_date', 'ingested_at', 'updated_at', '__ts_ms'])
               AS field_name, 'number' AS expected_type
    UNION ALL
    SELECT unnest(['name', 'status', 'activity', 'sector', 'country', 'town', '__op', '__deleted']), 'string'
), fields AS (
    SELECT message_ts, change,
           unnest(list_distinct(json_keys(change) || (SELECT list(field_name) FROM expected))) AS field_name
    FROM (SELECT DISTINCT * FROM {judged_messages} WHERE json_type(change) = 'OBJECT')
), typed AS (
    SELECT *, regexp_replace(
                  replace(lower(coalesce(json_type(change, '/' || field_name), 'missing')), 'varchar', 'string'),
                  'u?bigint|double', 'number') AS json_type
    FROM fields
)
SELECT field_name, json_type,
       CASE WHEN expected_type IS NULL THEN 'unknown' WHEN json_type = 'missing' THEN 'missing'
            WHEN json_type IN (expected_type, 'null') THEN 'ok' ELSE 'wrong_type' END AS verdict,
       count(*) AS messages, min(message_ts) AS first_seen
FROM typed LEFT JOIN expected USING (field_name)
GROUP BY ALL
