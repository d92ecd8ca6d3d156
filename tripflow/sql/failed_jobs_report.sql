-- Failed jobs with counters, error length and last error line.
WITH t AS (
  SELECT *, regexp_replace(error_message, '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') AS trimmed FROM ingestion_jobs WHERE status = 'failed'
)
SELECT job_id, execution_mode,
       CAST(rows_total AS BIGINT) AS rows_total, CAST(rows_processed AS BIGINT) AS rows_processed,
       CAST(rows_failed AS BIGINT) AS rows_failed,
       CAST(COALESCE(length(error_message), 0) AS BIGINT) AS error_length,
       CASE WHEN trimmed IS NULL OR trimmed = '' THEN NULL ELSE string_split(trimmed, chr(10))[-1] END AS error_last_line
FROM t
