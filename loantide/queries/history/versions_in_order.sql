-- Each distinct version with what came before and after it.
SELECT *, lag(is_deleted) OVER loan AS was_deleted, lag(status) OVER loan AS old_status,
       coalesce(was_deleted = 0 AND lag(business) OVER loan = business, false) AS unchanged,
       max(source_updated_at) OVER (loan ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
       lead(message_ts) OVER loan AS next_ts
FROM (
    SELECT DISTINCT *,
           (name, status, funded_amount, loan_amount, activity, sector, country, town, posted_date) AS business
    FROM loan_versions
)
WINDOW loan AS (PARTITION BY id ORDER BY _version)
