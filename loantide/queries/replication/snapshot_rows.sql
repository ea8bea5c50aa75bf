-- The raw log after a bootstrap. Its version numbers are free, so they are left out.
SELECT *, 'r' AS _op, 0 AS is_deleted, strftime(posted_date, '%Y%m')::INT AS posted_ym FROM {landed_source}
