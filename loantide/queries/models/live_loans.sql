FROM loan_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _version DESC) = 1 AND is_deleted = 0
