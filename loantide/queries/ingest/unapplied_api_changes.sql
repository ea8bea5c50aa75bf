WITH both_sides AS (
    SELECT id, run_id, name, loan_amount::VARCHAR AS loan_amount, activity, sector, country, town,
           posted_date::VARCHAR AS posted_date
    FROM (FROM {applied_records} WHERE from_last = 1 UNION ALL BY NAME FROM {ingest_loans})
), cells AS (
    FROM both_sides UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (name, loan_amount, activity, sector, country, town, posted_date)
    )
)
SELECT id, api.run_id, column_name, source.value AS source_value, api.value AS api_value
FROM cells api JOIN cells source USING (id, column_name)
WHERE api.run_id IS NOT NULL AND source.run_id IS NULL
  AND api.value IS NOT NULL AND api.value IS DISTINCT FROM source.value
