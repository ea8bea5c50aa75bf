WITH live AS {live_loans}
SELECT 'source' AS stage, count(*) AS row_count, max(updated_at) AS newest FROM source_loans
UNION ALL SELECT 'topic', count(DISTINCT (topic_partition, message_offset)), max(message_ts) FROM change_messages
UNION ALL SELECT 'raw_log', count(DISTINCT (id, _version)), max(message_ts) FROM loan_versions
UNION ALL SELECT 'live', count(*), max(source_updated_at) FROM live
UNION ALL SELECT 'sector_mart', count(DISTINCT (country, sector)), NULL FROM live
UNION ALL SELECT 'feature_mart', count(*), NULL FROM live
