-- A page is read if all pages up to it have a non-empty answer, so its number equals its rank.
WITH answers AS (
    SELECT run_id, page, attempt, fetched_at, records
    FROM {readable_responses}
    WHERE attempt BETWEEN 1 AND 3 AND page >= 1
    QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id, page)
)
SELECT * FROM answers
WHERE records > 0
QUALIFY page = row_number() OVER (PARTITION BY run_id ORDER BY page)
