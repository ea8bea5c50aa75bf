WITH records AS {applied_records}, inserted AS (
    FROM source_loans
    UNION ALL
    SELECT id, name, status, funded_amount, loan_amount, activity, sector, country, town, posted_date,
           fetched_at, fetched_at
    FROM records
    WHERE from_first = 1 AND id NOT IN (SELECT id FROM source_loans)
)
SELECT i.* REPLACE (
           if(r.id IS NULL, i.status, r.status) AS status,
           if(r.id IS NULL, i.funded_amount, r.funded_amount) AS funded_amount,
           if(r.id IS NULL, i.updated_at, r.fetched_at) AS updated_at)
FROM inserted i
LEFT JOIN (FROM records WHERE from_last = 1) r ON r.id = i.id
