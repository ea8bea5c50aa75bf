WITH days AS (
    SELECT unnest(generate_series(min(message_ts)::DATE, max(message_ts)::DATE, INTERVAL 1 DAY))::DATE AS as_of_date
    FROM loan_versions
)
SELECT as_of_date, sector, count(*) AS live_loans, count(*) FILTER (funded_amount >= loan_amount) AS fully_funded_loans,
       sum(loan_amount::DECIMAL(15, 2))::DOUBLE AS total_loan_volume,
       sum(funded_amount::DECIMAL(15, 2))::DOUBLE AS total_funded
FROM days JOIN {deciding_versions} v ON message_ts::DATE <= as_of_date AND as_of_date < displaced_at::DATE
GROUP BY ALL
