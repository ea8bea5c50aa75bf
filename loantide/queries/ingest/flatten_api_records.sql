SELECT * EXCLUDE (fetched_at, invalid) FROM {judged_records}
