SELECT id, count(*) AS row_count, count(DISTINCT _version) AS versions
FROM loan_versions
GROUP BY id
HAVING row_count > 1
