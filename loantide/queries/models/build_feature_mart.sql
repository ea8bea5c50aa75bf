WITH loans AS {live_loans}
FROM {features_of_loans}
