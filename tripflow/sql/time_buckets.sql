-- Time-of-day bucket of each stored trip.
SELECT trip_id, CASE WHEN hour(trip_ts) < 6 THEN 'night' WHEN hour(trip_ts) < 12 THEN 'morning' WHEN hour(trip_ts) < 18 THEN 'afternoon' ELSE 'evening' END AS time_bucket
FROM stored_trips
