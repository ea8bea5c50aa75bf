SELECT sector, sum(funded_amount::DECIMAL(15, 2))::DOUBLE AS total_funded,
       row_number() OVER (ORDER BY total_funded DESC, sector)::INT AS place
FROM {live_loans}
GROUP BY sector
QUALIFY place <= 8
