-- What the published messages say. Their exact text is free, so it is left out.
WITH changes AS (SELECT *, json_object('id', id)::VARCHAR AS message_key FROM {capture_changes})
SELECT id, false AS is_tombstone, message_key, name, status, funded_amount::DOUBLE AS funded_amount,
       loan_amount::DOUBLE AS loan_amount, activity, sector, country, town, epoch_us(posted_date) AS posted_date,
       epoch_us(ingested_at) AS ingested_at, epoch_us(updated_at) AS updated_at, op AS __op,
       epoch_ms(TIMESTAMP '2026-07-01') AS __ts_ms, (op = 'd')::VARCHAR AS __deleted
FROM changes
UNION ALL BY NAME
SELECT id, true AS is_tombstone, message_key FROM changes WHERE op = 'd'
