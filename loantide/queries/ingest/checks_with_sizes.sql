-- The checks on the models of loan_versions, with each model's size. The surrounding statement defines run.
WITH features AS {build_feature_mart}
SELECT as_of, checks.*,
       CASE model WHEN 'raw' THEN (SELECT count(DISTINCT id) FROM loan_versions)
                  WHEN 'sector_mart' THEN (SELECT count(*) FROM {build_sector_mart})
                  ELSE (SELECT count(*) FROM features) END AS model_rows,
       if(model = 'feature_mart',
          (SELECT coalesce(sum(run.as_of - posted_date::DATE), 0)::BIGINT FROM features, run), NULL) AS total_age_days,
       bool_and(passed) OVER () AS run_passed
FROM {quality_gate} checks, run
