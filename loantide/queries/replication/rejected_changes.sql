SELECT DISTINCT topic_partition, message_offset, message_ts, message_key, message_value, outcome AS reason
FROM {judged_messages}
WHERE outcome NOT IN ('accepted', 'tombstone')
