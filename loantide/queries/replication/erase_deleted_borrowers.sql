SELECT DISTINCT * REPLACE (if(EXISTS (
    FROM loan_versions later WHERE later.id = v.id AND later.is_deleted = 1 AND later._version >= v._version
), '', name) AS name)
FROM loan_versions v
