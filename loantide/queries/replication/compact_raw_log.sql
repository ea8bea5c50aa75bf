SELECT DISTINCT *, strftime(posted_date, '%Y%m')::INT AS posted_ym
FROM loan_versions
QUALIFY _version = max(_version) OVER (PARTITION BY id)
