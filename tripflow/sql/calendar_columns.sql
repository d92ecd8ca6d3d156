-- Calendar day and Monday week start of each stored trip.
SELECT trip_id, CAST(trip_ts AS DATE) AS day_date, CAST(date_trunc('week', trip_ts) AS DATE) AS week_start
FROM stored_trips
