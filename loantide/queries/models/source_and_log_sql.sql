WITH newest AS (
    SELECT id, _op, source_updated_at, count(DISTINCT _version) OVER (PARTITION BY id) AS own_versions
    FROM loan_versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _version DESC) = 1
)
SELECT s.id IS NOT NULL AS in_source, coalesce(status, '') AS source_status, coalesce(_op, 'none') AS last_op,
       count(*) AS loans, coalesce(sum(own_versions), 0)::BIGINT AS versions,
       max(updated_at) AS newest_source_update, max(source_updated_at) AS newest_landed_update
FROM source_loans s FULL JOIN newest ON s.id = newest.id
GROUP BY ALL
