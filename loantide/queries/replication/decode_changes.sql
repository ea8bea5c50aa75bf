SELECT DISTINCT * FROM {landed_messages}
