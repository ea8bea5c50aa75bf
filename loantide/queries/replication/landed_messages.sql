-- Every accepted message, repeats included, as a row of the raw log.
SELECT topic_partition, try_cast(change ->> 'id' AS BIGINT) AS id,
       coalesce(change ->> 'name', '') AS name,
       coalesce(change ->> 'status', '') AS status,
       coalesce(try_cast(change ->> 'funded_amount' AS DOUBLE), 0) AS funded_amount,
       coalesce(try_cast(change ->> 'loan_amount' AS DOUBLE), 0) AS loan_amount,
       coalesce(change ->> 'activity', '') AS activity,
       coalesce(change ->> 'sector', '') AS sector,
       coalesce(change ->> 'country', '') AS country,
       coalesce(change ->> 'town', '') AS town,
       date_trunc('second', make_timestamp(coalesce(try_cast(change ->> 'posted_date' AS BIGINT), 0))) AS posted_date,
       date_trunc('second', make_timestamp(coalesce(try_cast(change ->> 'updated_at' AS BIGINT), 0)))
           AS source_updated_at,
       coalesce(change ->> '__op', '') AS _op,
       if((change ->> '__deleted') = 'true', 1, 0) AS is_deleted,
       message_offset AS _version, message_ts
FROM {judged_messages}
WHERE outcome = 'accepted'
