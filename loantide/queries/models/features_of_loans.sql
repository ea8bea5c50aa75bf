-- The feature mart of a relation named loans, which the surrounding statement defines.
SELECT id AS loan_id, loan_amount, funded_amount, loan_amount - funded_amount AS amount_remaining,
       round_even(funded_amount / nullif(loan_amount, 0) * 100 * 100, 0) / 100 AS funding_percentage,
       round_even(funded_amount / nullif(loan_amount, 0) * 1e4, 0) / 1e4 AS funding_ratio,
       round_even(log10(if(loan_amount > -1, loan_amount + 1, NULL)) * 1e4, 0) / 1e4 AS log_loan_amount,
       round_even(log10(if(funded_amount > -1, funded_amount + 1, NULL)) * 1e4, 0) / 1e4 AS log_funded_amount,
       sector, (sector = 'Agriculture')::INT AS is_sector_agriculture, (sector = 'Retail')::INT AS is_sector_retail,
       (sector = 'Services')::INT AS is_sector_services, (sector = 'Food')::INT AS is_sector_food,
       country, (country = 'Rwanda')::INT AS is_country_rwanda, (country = 'Kenya')::INT AS is_country_kenya,
       posted_date, month(posted_date)::INT AS posted_month, isodow(posted_date)::INT AS posted_day_of_week,
       (DATE '2026-07-15' - posted_date::DATE)::INT AS days_since_posted,
       (funded_amount >= loan_amount)::INT AS target_is_fully_funded
FROM loans
