-- Stored trips of the weeks starting 2025-04-07 through 2025-04-28.
SELECT trip_id, region, trip_ts, CAST(date_trunc('week', trip_ts) AS DATE) AS week_start
FROM stored_trips
WHERE CAST(date_trunc('week', trip_ts) AS DATE) BETWEEN DATE '2025-04-07' AND DATE '2025-04-28'
