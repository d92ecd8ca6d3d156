-- Weekly average and series for the region Vellmora.
WITH weekly AS (
  SELECT CAST(date_trunc('week', trip_ts) AS DATE) AS week_start, CAST(COUNT(*) AS BIGINT) AS trip_count
  FROM stored_trips WHERE region = 'Vellmora' GROUP BY 1
)
SELECT 'region' AS filter_type,
       'Vellmora' AS filter_value,
       COALESCE(AVG(trip_count), 0.0) AS average_trips_per_week,
       COALESCE(list(struct_pack(week_start := week_start, trip_count := trip_count) ORDER BY week_start), []) AS weekly_trip_counts
FROM weekly
