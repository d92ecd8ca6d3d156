-- Finished jobs and rows per day of their accepted terminal event.
WITH ev AS (
  SELECT DISTINCT * FROM job_events
), term AS (
  SELECT job_id, seq AS t_seq, event_id AS t_id FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY seq, event_id) AS n
    FROM ev WHERE event IN ('completed', 'failed')
  ) WHERE n = 1
), acc AS (
  SELECT ev.* FROM ev LEFT JOIN term USING (job_id)
  WHERE term.t_seq IS NULL OR ev.seq < term.t_seq OR (ev.seq = term.t_seq AND ev.event_id <= term.t_id)
), snap AS (
  SELECT a.job_id, a.status, a.rows_total, a.rows_processed, a.rows_failed, a.error_message,
    (SELECT event_ts FROM acc p WHERE p.job_id = a.job_id AND p.event = 'processing' ORDER BY p.seq, p.event_id LIMIT 1) AS started_at,
    (SELECT event_ts FROM acc f WHERE f.job_id = a.job_id AND f.event IN ('completed', 'failed') LIMIT 1) AS finished_at,
    a.event_ts AS updated_at, a.seq AS last_seq
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY seq DESC, event_id DESC) AS n FROM acc) a
  WHERE a.n = 1
)
SELECT CAST(finished_at AS DATE) AS day,
       CAST(COUNT(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_jobs,
       CAST(COUNT(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_jobs,
       CAST(SUM(rows_processed) AS BIGINT) AS rows_processed,
       CAST(SUM(rows_failed) AS BIGINT) AS rows_failed
FROM snap WHERE finished_at IS NOT NULL
GROUP BY 1
