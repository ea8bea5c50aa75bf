-- Replays every prefix of the runs by itself.
WITH runs AS (SELECT DISTINCT run_id FROM api_pages), live AS {live_loans}, touched AS (
    SELECT runs.run_id, id, arg_max(coalesce(funded_amount, 0), from_first) AS funded
    FROM runs JOIN {applied_records} r ON r.run_id <= runs.run_id
    GROUP BY ALL
), counts AS (
    SELECT run_id,
           (SELECT count(*) FROM source_loans) + count(t.id) - count(s.id) AS source_count,
           (SELECT count(*) FROM live) + count(t.id) - count(l.id) AS target_count,
           ((SELECT coalesce(sum(funded_amount::DECIMAL(15, 2)), 0) FROM live)
            + coalesce(sum(t.funded - coalesce(l.funded_amount, 0)::DECIMAL(15, 2)), 0))::DOUBLE AS total_funded
    FROM runs
    LEFT JOIN touched t USING (run_id)
    LEFT JOIN source_loans s ON s.id = t.id
    LEFT JOIN live l ON l.id = t.id
    GROUP BY run_id
)
SELECT run_id, source_count, target_count, source_count - target_count AS drift, total_funded FROM counts
