WITH loans AS {live_loans_after_messages}
FROM {sector_mart_of_loans}
