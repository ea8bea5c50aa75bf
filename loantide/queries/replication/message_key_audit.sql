WITH accepted AS (
    SELECT DISTINCT topic_partition, message_offset, try_cast(change ->> 'id' AS BIGINT) AS id,
           try_cast(regexp_extract(message_key, '^[{]"id":(-?\d+)[}]$', 1) AS BIGINT) AS keyed_id
    FROM {judged_messages}
    WHERE outcome = 'accepted'
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY id, topic_partition) AS here, count(*) OVER (PARTITION BY id) AS anywhere
    FROM accepted
)
SELECT topic_partition, count(*) AS messages, count(*) FILTER (keyed_id IS NULL) AS without_key,
       count(*) FILTER (keyed_id <> id) AS with_wrong_key, count(DISTINCT id) AS loans,
       count(DISTINCT id) FILTER (here < anywhere) AS split_loans,
       first(id ORDER BY here DESC, id) AS busiest_loan, max(here) AS busiest_loan_messages
FROM placed
GROUP BY topic_partition
