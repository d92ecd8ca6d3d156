-- Per datasource: trips, regions, first and last trip, share of all trips.
SELECT datasource,
       CAST(COUNT(*) AS BIGINT) AS trip_count,
       CAST(COUNT(DISTINCT region) AS BIGINT) AS region_count,
       MIN(trip_ts) AS first_trip_ts,
       MAX(trip_ts) AS last_trip_ts,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM stored_trips) AS share
FROM stored_trips
GROUP BY datasource
