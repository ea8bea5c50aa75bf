WITH loans AS {live_loans_after_messages}
FROM {staging_of_loans}
