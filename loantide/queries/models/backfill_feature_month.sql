SELECT *, strftime(posted_date, '%Y%m')::INT AS posted_ym FROM {build_feature_mart} WHERE posted_ym <> 202606
UNION ALL
SELECT *, strftime(posted_date, '%Y%m')::INT AS posted_ym FROM {incremental_feature_mart} WHERE posted_ym = 202606
