SELECT id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM loan_versions
GROUP BY id
QUALIFY estimated_rows >= total_rows * 0.0015e0
