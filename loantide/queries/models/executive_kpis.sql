SELECT coalesce(sum(funded_amount::DECIMAL(15, 2)), 0)::DOUBLE AS total_funded,
       round_even(favg(funding_percentage) * 100, 0) / 100 AS avg_funding_rate,
       count(*) AS total_entrepreneurs
FROM {enriched_loans}
