SELECT DISTINCT *
FROM loan_versions
QUALIFY message_ts >= TIMESTAMP '2026-06-01' OR _version = max(_version) OVER (PARTITION BY id)
