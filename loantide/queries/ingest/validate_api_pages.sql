SELECT run_id, page, attempt, count(*)::INT AS records, count(*) FILTER (invalid)::INT AS invalid_records,
       invalid_records = 0 AS accepted, CASE WHEN accepted THEN records ELSE 0 END AS ingested
FROM {judged_records}
GROUP BY run_id, page, attempt
