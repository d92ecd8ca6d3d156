-- Weekly average and series for trips touching the box 21.2,48.6,21.4,48.8.
WITH pts AS (
  SELECT *,
    CAST(regexp_extract(origin_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 1) AS DOUBLE) AS o_lon,
    CAST(regexp_extract(origin_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 2) AS DOUBLE) AS o_lat,
    CAST(regexp_extract(destination_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 1) AS DOUBLE) AS d_lon,
    CAST(regexp_extract(destination_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 2) AS DOUBLE) AS d_lat
  FROM stored_trips
), weekly AS (
  SELECT CAST(date_trunc('week', trip_ts) AS DATE) AS week_start, CAST(COUNT(*) AS BIGINT) AS trip_count
  FROM pts
  WHERE (o_lon BETWEEN 21.2 AND 21.4 AND o_lat BETWEEN 48.6 AND 48.8)
     OR (d_lon BETWEEN 21.2 AND 21.4 AND d_lat BETWEEN 48.6 AND 48.8)
  GROUP BY 1
)
SELECT 'bounding_box' AS filter_type,
       '21.2,48.6,21.4,48.8' AS filter_value,
       COALESCE(AVG(trip_count), 0.0) AS average_trips_per_week,
       COALESCE(list(struct_pack(week_start := week_start, trip_count := trip_count) ORDER BY week_start), []) AS weekly_trip_counts
FROM weekly
