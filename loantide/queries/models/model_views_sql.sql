SELECT loan_status, funding_tier, count(*) AS loans, count(DISTINCT country) AS countries,
       sum(amount_remaining::DECIMAL(16, 2))::DOUBLE AS total_remaining
FROM {enriched_loans}
GROUP BY ALL
