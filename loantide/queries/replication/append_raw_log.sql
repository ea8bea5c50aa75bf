SELECT strftime(posted_date, '%Y%m')::INT AS posted_ym, count(*) AS row_count, count(DISTINCT id) AS loans,
       count(*) FILTER (is_deleted = 1) AS deletes, sum(funded_amount::DECIMAL(15, 2))::DOUBLE AS funded_sum
FROM (FROM loan_versions UNION ALL BY NAME FROM {decode_changes})
GROUP BY ALL
