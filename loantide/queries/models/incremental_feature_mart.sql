WITH loans AS {live_loans_after_messages}
FROM {features_of_loans}
