SELECT * EXCLUDE (topic_partition), strftime(posted_date, '%Y%m')::INT AS posted_ym FROM {landed_messages}
