WITH enriched AS {enriched_loans}, sectors AS {build_sector_mart}, features AS {build_feature_mart}
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('not_null', 'raw', 'id', (SELECT count(*) - count(id) FROM loan_versions)),
    ('not_null', 'staged', 'loan_id', (SELECT count(*) - count(loan_id) FROM enriched)),
    ('not_null', 'staged', 'loan_status', (SELECT count(*) - count(loan_status) FROM enriched)),
    ('not_null', 'staged', 'loan_amount', (SELECT count(*) - count(loan_amount) FROM enriched)),
    ('not_null', 'enriched', 'funding_tier', (SELECT count(*) - count(funding_tier) FROM enriched)),
    ('not_null', 'sector_mart', 'country', (SELECT count(*) - count(country) FROM sectors)),
    ('not_null', 'sector_mart', 'total_loan_volume', (SELECT count(*) - count(total_loan_volume) FROM sectors)),
    ('not_null', 'feature_mart', 'loan_id', (SELECT count(*) - count(loan_id) FROM features)),
    ('not_null', 'feature_mart', 'target_is_fully_funded',
        (SELECT count(*) - count(target_is_fully_funded) FROM features)),
    ('unique', 'staged', 'loan_id',
        (SELECT count(*) FROM (SELECT 1 FROM enriched GROUP BY loan_id HAVING count(*) > 1))),
    ('unique', 'feature_mart', 'loan_id',
        (SELECT count(*) FROM (SELECT 1 FROM features GROUP BY loan_id HAVING count(*) > 1))),
    ('accepted_values', 'staged', 'loan_status', (SELECT count(*) FROM {check_accepted_values})),
    ('accepted_values', 'enriched', 'funding_tier',
        (SELECT count(DISTINCT funding_tier) FROM enriched
         WHERE funding_tier NOT IN ('Fully Funded', 'Almost Funded', 'Needs Funding'))),
    ('accepted_values', 'feature_mart', 'target_is_fully_funded',
        (SELECT count(DISTINCT target_is_fully_funded) FROM features WHERE target_is_fully_funded NOT IN (0, 1))),
    ('non_negative', 'staged', 'loan_amount', (SELECT count(*) FROM enriched WHERE loan_amount < 0))
) AS checks (check_name, model, column_name, failures)
