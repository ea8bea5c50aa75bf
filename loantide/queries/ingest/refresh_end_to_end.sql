WITH touched AS (SELECT id FROM {applied_records}), loans AS (
    SELECT coalesce(country, '') AS country, coalesce(sector, '') AS sector,
           coalesce(loan_amount, 0)::DOUBLE AS loan_amount, coalesce(funded_amount, 0)::DOUBLE AS funded_amount
    FROM {ingest_loans}
    WHERE id IN (FROM touched)
    UNION ALL
    SELECT country, sector, loan_amount, funded_amount FROM {live_loans} WHERE id NOT IN (FROM touched)
)
FROM {sector_mart_of_loans}
