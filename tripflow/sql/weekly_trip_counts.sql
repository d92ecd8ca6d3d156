-- Trips per week for the region Vellmora; weeks without trips absent.
SELECT CAST(date_trunc('week', trip_ts) AS DATE) AS week_start, CAST(COUNT(*) AS BIGINT) AS trip_count
FROM stored_trips
WHERE region = 'Vellmora'
GROUP BY 1
ORDER BY 1
