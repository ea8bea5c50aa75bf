SELECT id, if(id IN (SELECT id FROM source_loans_prior), 'u', 'c') AS op, * EXCLUDE (id)
FROM (FROM source_loans EXCEPT FROM source_loans_prior)
UNION ALL BY NAME
SELECT id, 'd' AS op FROM source_loans_prior WHERE id NOT IN (SELECT id FROM source_loans)
