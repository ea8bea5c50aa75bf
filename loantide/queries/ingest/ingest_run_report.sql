WITH pages AS (
    SELECT run_id, count(*) AS n, count(*) FILTER (NOT accepted) AS rejected
    FROM {read_api_pages} r JOIN {validate_api_pages} v USING (run_id, page, attempt)
    GROUP BY run_id
), records AS (
    SELECT run_id, count(*) AS n, count(*) FILTER (from_first = 1 AND id NOT IN (SELECT id FROM source_loans)) AS new
    FROM {applied_records}
    GROUP BY run_id
), failed AS (
    SELECT run_id, page FROM api_pages
    EXCEPT
    SELECT run_id, page FROM {readable_responses} WHERE attempt BETWEEN 1 AND 3
)
SELECT runs.run_id, coalesce(pages.n, 0) AS pages_read, coalesce(rejected, 0) AS pages_rejected,
       coalesce(records.n, 0) AS records_ingested, coalesce(new, 0) AS inserted,
       records_ingested - inserted AS updated, if(failed.page IS NULL, 'complete', 'failed') AS outcome
FROM (SELECT DISTINCT run_id FROM api_pages) runs
LEFT JOIN pages USING (run_id)
LEFT JOIN records USING (run_id)
LEFT JOIN failed ON failed.run_id = runs.run_id AND failed.page = coalesce(pages.n, 0) + 1
