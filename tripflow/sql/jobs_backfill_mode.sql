-- Job rows with a missing execution mode read as 'local'.
SELECT job_id, COALESCE(execution_mode, 'local') AS execution_mode, status, rows_total, rows_processed, rows_failed
FROM ingestion_jobs
