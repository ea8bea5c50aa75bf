SELECT id, coalesce(name, '') AS name, coalesce(status, '') AS status, coalesce(funded_amount, 0) AS funded_amount,
       coalesce(loan_amount, 0) AS loan_amount, coalesce(activity, '') AS activity, coalesce(sector, '') AS sector,
       coalesce(country, '') AS country, coalesce(town, '') AS town,
       coalesce(posted_date, TIMESTAMP '1970-01-01') AS posted_date,
       coalesce(source_updated_at, TIMESTAMP '1970-01-01') AS source_updated_at,
       CASE problem WHEN 'missing_in_target' THEN 'c' WHEN 'different' THEN 'u' ELSE 'd' END AS _op,
       (_op = 'd')::INT AS is_deleted, coalesce(highest + 1, 0) AS _version
FROM {reconcile_rows} r
LEFT JOIN {landed_source} s USING (id)
LEFT JOIN (SELECT id, max(_version) AS highest FROM loan_versions GROUP BY id) v USING (id)
