-- Per region: trips, datasources, first and last trip, active weeks, weekly average.
SELECT region,
       CAST(COUNT(*) AS BIGINT) AS trip_count,
       CAST(COUNT(DISTINCT datasource) AS BIGINT) AS datasource_count,
       MIN(trip_ts) AS first_trip_ts,
       MAX(trip_ts) AS last_trip_ts,
       CAST(COUNT(DISTINCT CAST(date_trunc('week', trip_ts) AS DATE)) AS BIGINT) AS weeks_with_trips,
       CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT CAST(date_trunc('week', trip_ts) AS DATE)) AS average_trips_per_week
FROM stored_trips
GROUP BY region
