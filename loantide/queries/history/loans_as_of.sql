WITH loans AS (
    FROM loan_versions
    WHERE message_ts <= TIMESTAMP '2026-04-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _version DESC) = 1 AND is_deleted = 0
)
SELECT * EXCLUDE (_version) FROM {staging_of_loans}
