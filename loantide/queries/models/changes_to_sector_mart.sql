WITH loans AS (FROM {latest_messages} WHERE is_deleted = 0)
FROM {sector_mart_of_loans}
