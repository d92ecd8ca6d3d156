-- Each distinct event as its eight-field JSON message (UTC ISO time, nulls kept).
WITH ev AS (SELECT DISTINCT * FROM job_events)
SELECT event_id,
       CAST(json_object(
         'event', event, 'job_id', job_id, 'status', status,
         'rows_total', rows_total, 'rows_processed', rows_processed, 'rows_failed', rows_failed,
         'error_message', error_message,
         'timestamp', strftime(event_ts, '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN epoch_us(event_ts) % 1000000 = 0 THEN ''
                   ELSE '.' || lpad(CAST(epoch_us(event_ts) % 1000000 AS VARCHAR), 6, '0') END
           || '+00:00'
       ) AS VARCHAR) AS payload
FROM ev
