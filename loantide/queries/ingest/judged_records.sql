-- Every record of every readable response, typed, and whether the source table would refuse it.
WITH elements AS (
    SELECT run_id, page, attempt, fetched_at, unnest(range(records))::INT AS pos,
           unnest(json_extract(document, '$.loans[*]')) AS record
    FROM {readable_responses}
    WHERE records > 0
), typed AS (
    SELECT run_id, page, attempt, fetched_at, pos, record,
           CASE WHEN regexp_full_match(record ->> 'id', '[+-]?\d+') THEN try_cast(record ->> 'id' AS BIGINT) END AS id,
           record ->> 'name' AS name,
           record ->> 'status' AS status,
           try_cast(record ->> 'funded_amount' AS DECIMAL(15, 2)) AS funded_amount,
           try_cast(record ->> 'loan_amount' AS DECIMAL(15, 2)) AS loan_amount,
           record ->> 'activity' AS activity,
           record ->> 'sector' AS sector,
           record ->> '$.location.country' AS country,
           record ->> '$.location.town' AS town,
           try_cast(regexp_extract(record ->> 'posted_date', '^([\d-]{10}(T[\d:.]+)?)(Z|[+-][\d:]+)?$', 1) AS TIMESTAMP)
               AS posted_date
    FROM elements
)
SELECT * EXCLUDE (record),
       coalesce(
           id IS NULL OR length(name) > 255 OR length(status) > 50
           OR greatest(length(activity), length(sector), length(country), length(town)) > 150
           OR (funded_amount IS NULL AND (record ->> 'funded_amount') IS NOT NULL)
           OR (loan_amount IS NULL AND (record ->> 'loan_amount') IS NOT NULL)
           OR (posted_date IS NULL AND (record ->> 'posted_date') IS NOT NULL),
           false) AS invalid
FROM typed
