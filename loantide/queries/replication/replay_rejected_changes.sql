WITH sound AS (
    SELECT topic_partition, message_offset AS _version FROM {judged_messages} WHERE outcome IN ('accepted', 'tombstone')
), repaired AS (
    WITH change_messages AS (
        FROM message_repairs QUALIFY repair_id = max(repair_id) OVER (PARTITION BY topic_partition, message_offset)
    )
    FROM {decode_changes}
), replayed AS (
    FROM repaired ANTI JOIN sound USING (topic_partition, _version) ANTI JOIN loan_versions USING (id, _version)
), log_before AS (
    FROM loan_versions UNION ALL BY NAME FROM {decode_changes}
), winners AS (
    SELECT moment, id, _version, is_deleted = 0 AS live,
           (name, status, funded_amount, loan_amount, activity, sector, country, town, posted_date) AS state
    FROM (
        SELECT 'before' AS moment, * FROM log_before
        UNION ALL BY NAME SELECT 'after' AS moment, * FROM (FROM log_before UNION ALL BY NAME FROM replayed)
    )
    QUALIFY row_number() OVER (PARTITION BY moment, id ORDER BY _version DESC, topic_partition DESC NULLS LAST) = 1
)
SELECT id, replayed, b._version AS version_before, a._version AS version_after,
       CASE WHEN a.live AND b.live IS NOT TRUE THEN 'created'
            WHEN b.live AND NOT a.live THEN 'deleted'
            WHEN a.live AND a.state <> b.state THEN 'updated'
            ELSE 'unchanged' END AS effect
FROM (SELECT id, count(*) AS replayed FROM replayed GROUP BY id)
JOIN (FROM winners WHERE moment = 'after') a USING (id)
LEFT JOIN (FROM winners WHERE moment = 'before') b USING (id)
