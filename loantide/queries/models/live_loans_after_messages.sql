FROM (FROM loan_versions UNION ALL BY NAME FROM {landed_messages})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _version DESC, topic_partition DESC NULLS LAST) = 1
    AND is_deleted = 0
