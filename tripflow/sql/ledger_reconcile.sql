-- Recorded processed rows against stored trips per job.
WITH s AS (SELECT ingestion_job_id, COUNT(*) AS n FROM stored_trips GROUP BY 1)
SELECT j.job_id, j.status, CAST(j.rows_processed AS BIGINT) AS recorded,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS stored_rows, j.rows_processed = COALESCE(s.n, 0) AS matches
FROM ingestion_jobs j LEFT JOIN s ON s.ingestion_job_id = j.job_id
