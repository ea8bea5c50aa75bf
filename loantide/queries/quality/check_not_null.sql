SELECT *, count(*) OVER (PARTITION BY column_name) AS column_failures
FROM (
    SELECT 'status' AS column_name, id FROM source_loans WHERE status IS NULL
    UNION ALL SELECT 'loan_amount', id FROM source_loans WHERE loan_amount IS NULL
    UNION ALL SELECT 'country', id FROM source_loans WHERE country IS NULL
)
