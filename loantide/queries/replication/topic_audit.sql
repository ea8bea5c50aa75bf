SELECT topic_partition, count(DISTINCT message_offset) AS messages, count(*) - messages AS repeats,
       count(DISTINCT message_offset) FILTER (message_value IS NULL) AS tombstones,
       min(message_offset) AS first_offset, max(message_offset) AS last_offset,
       last_offset - first_offset + 1 - messages AS missing_offsets, greatest(max(gap), 0) AS largest_gap,
       max(message_ts) AS newest_message
FROM (
    SELECT *,
           message_offset - lag(message_offset) OVER (PARTITION BY topic_partition ORDER BY message_offset) - 1 AS gap
    FROM change_messages
)
GROUP BY topic_partition
