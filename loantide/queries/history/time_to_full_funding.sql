SELECT country, sector, count(*) AS loans, count(hours) AS funded_loans, avg(hours) AS mean_hours,
       median(hours) AS median_hours
FROM (
    SELECT country, sector, (
        SELECT min(greatest(epoch(v.source_updated_at - l.posted_date), 0)) / 3600
        FROM loan_versions v
        WHERE v.id = l.id AND v.is_deleted = 0 AND v.funded_amount >= v.loan_amount
    ) AS hours
    FROM {live_loans} l
    WHERE posted_date >= TIMESTAMP '2026-01-01'
)
GROUP BY ALL
