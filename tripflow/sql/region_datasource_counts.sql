-- Trips per region and datasource.
SELECT region, datasource, CAST(COUNT(*) AS BIGINT) AS trip_count
FROM stored_trips
GROUP BY 1, 2
