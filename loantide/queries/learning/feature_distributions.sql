SELECT feature, target_is_fully_funded, count(value) AS filled, count(*) - count(value) AS missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, median(value) AS median_value,
       stddev_pop(value) AS stddev_value
FROM {build_feature_mart} UNPIVOT INCLUDE NULLS (value FOR feature IN (
    loan_amount, funded_amount, amount_remaining, funding_ratio, log_loan_amount, log_funded_amount, days_since_posted
))
GROUP BY ALL
