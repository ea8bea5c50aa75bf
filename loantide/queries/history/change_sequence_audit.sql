WITH v AS (SELECT *, next_ts IS NULL AS is_latest FROM {versions_in_order})
SELECT id, _version, 'no_create' AS anomaly, is_latest FROM v WHERE was_deleted IS NULL AND _op NOT IN ('c', 'r')
UNION ALL SELECT id, _version, 'update_after_delete', is_latest FROM v WHERE was_deleted = 1 AND _op = 'u'
UNION ALL SELECT id, _version, 'repeated_create', is_latest FROM v WHERE was_deleted = 0 AND _op IN ('c', 'r')
UNION ALL SELECT id, _version, 'stale', is_latest FROM v WHERE is_deleted = 0 AND source_updated_at < newest_before
