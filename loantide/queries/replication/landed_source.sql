-- The source table as it would look in the raw log.
SELECT id, coalesce(name, '') AS name, coalesce(status, '') AS status,
       coalesce(funded_amount, 0)::DOUBLE AS funded_amount, coalesce(loan_amount, 0)::DOUBLE AS loan_amount,
       coalesce(activity, '') AS activity, coalesce(sector, '') AS sector, coalesce(country, '') AS country,
       coalesce(town, '') AS town,
       date_trunc('second', coalesce(posted_date, TIMESTAMP '1970-01-01')) AS posted_date,
       date_trunc('second', coalesce(updated_at, TIMESTAMP '1970-01-01')) AS source_updated_at
FROM source_loans
