SELECT * EXCLUDE (range_seconds) FROM {counter_rate} WHERE range_seconds = 60
