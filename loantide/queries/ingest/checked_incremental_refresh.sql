WITH refreshed AS (
    FROM loan_versions
    UNION ALL BY NAME
    SELECT id, coalesce(status, '') AS status, coalesce(country, '') AS country, coalesce(sector, '') AS sector,
           coalesce(loan_amount, 0)::DOUBLE AS loan_amount, coalesce(funded_amount, 0)::DOUBLE AS funded_amount,
           coalesce(posted_date, TIMESTAMP '1970-01-01') AS posted_date, 0 AS is_deleted,
           (SELECT max(_version) + 1 FROM loan_versions) AS _version
    FROM {ingest_loans}
    WHERE id IN (SELECT id FROM {applied_records})
)
(WITH run AS (SELECT DATE '2026-07-01' AS as_of) FROM {checks_with_sizes})
UNION ALL
(WITH run AS (SELECT DATE '2026-07-15' AS as_of), loan_versions AS (FROM refreshed) FROM {checks_with_sizes})
