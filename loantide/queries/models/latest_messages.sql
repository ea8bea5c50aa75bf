FROM {landed_messages}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _version DESC, topic_partition DESC) = 1
