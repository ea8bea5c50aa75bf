WITH loans AS {live_loans}
SELECT * EXCLUDE (_version) FROM {staging_of_loans}
