-- Trips per region and time-of-day bucket.
SELECT region, CASE WHEN hour(trip_ts) < 6 THEN 'night' WHEN hour(trip_ts) < 12 THEN 'morning' WHEN hour(trip_ts) < 18 THEN 'afternoon' ELSE 'evening' END AS time_bucket, CAST(COUNT(*) AS BIGINT) AS trip_count
FROM stored_trips
GROUP BY 1, 2
