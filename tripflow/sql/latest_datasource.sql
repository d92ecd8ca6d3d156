-- Latest trip time per top region and the smallest datasource at that time.
WITH latest AS (
  SELECT region, MAX(trip_ts) AS latest_trip_ts
  FROM stored_trips WHERE region IN (SELECT region FROM stored_trips GROUP BY region ORDER BY COUNT(*) DESC, region LIMIT 2) GROUP BY region
)
SELECT l.region, MIN(s.datasource) AS datasource, l.latest_trip_ts
FROM latest l JOIN stored_trips s ON s.region = l.region AND s.trip_ts = l.latest_trip_ts
GROUP BY l.region, l.latest_trip_ts
