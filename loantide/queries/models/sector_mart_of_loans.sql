-- The sector mart of a relation named loans, which the surrounding statement defines.
SELECT country, sector, count(*) AS total_loans,
       sum(loan_amount::DECIMAL(15, 2))::DOUBLE AS total_loan_volume,
       sum(funded_amount::DECIMAL(15, 2))::DOUBLE AS total_funded_volume,
       sum(loan_amount::DECIMAL(15, 2) - funded_amount::DECIMAL(15, 2))::DOUBLE AS total_funding_gap,
       round_even(total_funded_volume / nullif(total_loan_volume, 0) * 100 * 100, 0) / 100 AS funding_rate_percentage
FROM loans
GROUP BY country, sector
