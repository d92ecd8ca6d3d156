-- Per region: weeks with trips, trips and their ratio.
WITH weekly AS (
  SELECT region, CAST(date_trunc('week', trip_ts) AS DATE) AS week_start, COUNT(*) AS c FROM stored_trips GROUP BY 1, 2
)
SELECT region,
       CAST(COUNT(*) AS BIGINT) AS weeks_with_trips,
       CAST(SUM(c) AS BIGINT) AS trip_count,
       CAST(SUM(c) AS DOUBLE) / COUNT(*) AS average_trips_per_week
FROM weekly
GROUP BY region
