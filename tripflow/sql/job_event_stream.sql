-- Per subscription: snapshot event then later accepted events through the first terminal one.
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
), idx AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY seq, event_id) AS i FROM acc
), snap_at AS (
  SELECT w.watch_id, w.job_id, MAX(idx.i) AS s
  FROM status_watches w JOIN idx ON idx.job_id = w.job_id AND idx.event_ts <= w.watched_at
  GROUP BY w.watch_id, w.job_id
)
SELECT s.watch_id, CAST(idx.i - s.s AS BIGINT) AS position, s.job_id,
       CASE WHEN idx.i = s.s THEN 'snapshot' ELSE idx.event END AS event,
       idx.status, idx.rows_total, idx.rows_processed, idx.rows_failed, idx.error_message
FROM snap_at s JOIN idx ON idx.job_id = s.job_id AND idx.i >= s.s
