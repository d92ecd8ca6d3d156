-- Trips per region and week.
SELECT region, CAST(date_trunc('week', trip_ts) AS DATE) AS week_start, CAST(COUNT(*) AS BIGINT) AS trip_count
FROM stored_trips
GROUP BY 1, 2
