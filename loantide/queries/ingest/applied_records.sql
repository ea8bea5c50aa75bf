-- The records that reach the source table, numbered per id from the first and from the last.
SELECT r.*,
       row_number() OVER (PARTITION BY id ORDER BY run_id, page, pos) AS from_first,
       row_number() OVER (PARTITION BY id ORDER BY run_id DESC, page DESC, pos DESC) AS from_last
FROM (FROM {judged_records} QUALIFY NOT bool_or(invalid) OVER (PARTITION BY run_id, page, attempt)) r
SEMI JOIN {read_api_pages} p USING (run_id, page, attempt)
