-- Vellmora morning trips from 2025-04-01 through 2025-04-30.
SELECT trip_id, region, CASE WHEN hour(trip_ts) < 6 THEN 'night' WHEN hour(trip_ts) < 12 THEN 'morning' WHEN hour(trip_ts) < 18 THEN 'afternoon' ELSE 'evening' END AS time_bucket, CAST(trip_ts AS DATE) AS day_date
FROM stored_trips
WHERE region = 'Vellmora'
  AND CASE WHEN hour(trip_ts) < 6 THEN 'night' WHEN hour(trip_ts) < 12 THEN 'morning' WHEN hour(trip_ts) < 18 THEN 'afternoon' ELSE 'evening' END = 'morning'
  AND CAST(trip_ts AS DATE) BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
