SELECT id, first_version, name, status, funded_amount, loan_amount, activity, sector, country, town, posted_date,
       arg_min(message_ts, _version) AS valid_from, arg_max_null(next_ts, _version) AS valid_to,
       count(*) AS versions, bool_or(next_ts IS NULL) AS is_current
FROM (
    SELECT *, max(_version) FILTER (NOT unchanged) OVER (PARTITION BY id ORDER BY _version) AS first_version
    FROM {versions_in_order}
    WHERE is_deleted = 0
)
GROUP BY ALL
