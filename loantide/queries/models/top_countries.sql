SELECT country, sum(funded_amount::DECIMAL(15, 2))::DOUBLE AS total_funded,
       row_number() OVER (ORDER BY total_funded DESC, country)::INT AS place
FROM {live_loans}
GROUP BY country
QUALIFY place <= 8
