-- Trips left after deleting the failed jobs.
SELECT trip_id, ingestion_job_id FROM stored_trips
WHERE ingestion_job_id NOT IN (SELECT job_id FROM ingestion_jobs WHERE status = 'failed')
