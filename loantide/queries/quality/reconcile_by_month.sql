WITH s AS (
    SELECT strftime(posted_date, '%Y%m')::INT AS posted_ym, count(*) AS n, sum(funded_amount::DECIMAL(15, 2)) AS funded
    FROM {landed_source} GROUP BY ALL
), t AS (
    SELECT strftime(posted_date, '%Y%m')::INT AS posted_ym, count(*) AS n, sum(funded_amount::DECIMAL(15, 2)) AS funded
    FROM {live_loans} GROUP BY ALL
)
SELECT posted_ym, coalesce(s.n, 0) AS source_count, coalesce(t.n, 0) AS target_count,
       source_count - target_count AS drift, coalesce(s.funded, 0)::DOUBLE AS source_funded,
       coalesce(t.funded, 0)::DOUBLE AS target_funded, drift = 0 AND source_funded = target_funded AS in_sync
FROM s FULL JOIN t USING (posted_ym)
