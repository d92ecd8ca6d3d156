-- One queued job per admitted file with an accepted execution mode.
SELECT job_id,
       file_id,
       CASE WHEN source_name IS NULL OR source_name = '' THEN regexp_replace(original_filename, '\.[^.]*$', '')
            ELSE source_name END AS source_name,
       original_filename,
       CASE WHEN execution_mode IS NULL THEN 'local' ELSE lower(regexp_replace(execution_mode, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END AS execution_mode,
       'queued' AS status,
       CAST(0 AS BIGINT) AS rows_total,
       CAST(0 AS BIGINT) AS rows_processed,
       CAST(0 AS BIGINT) AS rows_failed
FROM landed_files
WHERE lower(original_filename) LIKE '%.csv'
  AND CASE WHEN execution_mode IS NULL THEN 'local' ELSE lower(regexp_replace(execution_mode, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END IN ('local', 'spark')
