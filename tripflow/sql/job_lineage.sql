-- Each stored trip with its job's status and mode; orphans flagged.
SELECT t.trip_id, t.ingestion_job_id, j.status AS job_status, j.execution_mode, j.job_id IS NULL AS orphan
FROM stored_trips t LEFT JOIN ingestion_jobs j ON j.job_id = t.ingestion_job_id
