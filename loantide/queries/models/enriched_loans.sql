SELECT loan_id, entrepreneur_name, loan_status, funded_amount, loan_amount, amount_remaining,
       CASE WHEN amount_remaining = 0 THEN 'Fully Funded'
            WHEN amount_remaining BETWEEN 0 AND loan_amount * 0.1e0 THEN 'Almost Funded'
            ELSE 'Needs Funding' END AS funding_tier,
       round_even(funded_amount / nullif(loan_amount, 0) * 100 * 100, 0) / 100 AS funding_percentage,
       activity, sector, country, town, posted_date
FROM {staged_loans}
