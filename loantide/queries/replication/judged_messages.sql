-- Every message, repeats included, with its parsed value and what becomes of it.
SELECT *,
       CASE WHEN message_value IS NULL THEN 'tombstone'
            WHEN json_type(change) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (change ->> 'id') IS NULL THEN 'no_key'
            WHEN json_type(change, 'id') NOT IN ('BIGINT', 'UBIGINT') OR try_cast(change ->> 'id' AS BIGINT) IS NULL
                 OR json_type(change, 'funded_amount') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                 OR json_type(change, 'loan_amount') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                 OR json_type(change, 'posted_date') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
                 OR json_type(change, 'updated_at') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'bad_type'
            ELSE 'accepted' END AS outcome
FROM (SELECT *, CASE WHEN json_valid(message_value) THEN message_value::JSON END AS change FROM change_messages)
