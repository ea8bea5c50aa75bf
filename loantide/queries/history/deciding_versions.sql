-- Each undeleted version decides its loan from its arrival until a higher version has arrived.
SELECT *, coalesce(
    min(message_ts) OVER (PARTITION BY id ORDER BY _version DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    TIMESTAMP '9999-01-01') AS displaced_at
FROM (SELECT DISTINCT * FROM loan_versions)
QUALIFY is_deleted = 0
