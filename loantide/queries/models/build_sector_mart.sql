WITH loans AS {live_loans}
FROM {sector_mart_of_loans}
