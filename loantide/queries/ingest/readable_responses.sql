-- Distinct responses that succeeded with a JSON object, and the length of their loans array.
SELECT run_id, page, attempt, fetched_at, document,
       coalesce(json_array_length(document, '$.loans'), 0)::INT AS records
FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM api_pages
    WHERE http_status < 400
)
WHERE json_type(document) = 'OBJECT'
