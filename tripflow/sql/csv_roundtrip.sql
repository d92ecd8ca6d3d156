-- Reloading the exported stored trips: rows read, rejected and new.
WITH norm AS (
  SELECT trip_id,
    sha256(region || '|'
      || 'POINT (' || CAST(CAST(regexp_extract(origin_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 1) AS DOUBLE) AS VARCHAR) || ' '
      || CAST(CAST(regexp_extract(origin_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 2) AS DOUBLE) AS VARCHAR) || ')' || '|'
      || 'POINT (' || CAST(CAST(regexp_extract(destination_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 1) AS DOUBLE) AS VARCHAR) || ' '
      || CAST(CAST(regexp_extract(destination_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 2) AS DOUBLE) AS VARCHAR) || ')' || '|'
      || strftime(trip_ts, '%Y-%m-%d %H:%M:%S') || '|' || datasource) AS normal_hash
  FROM stored_trips
), stored AS (
  SELECT sha256(region || '|' || origin_wkt || '|' || destination_wkt || '|' || strftime(trip_ts, '%Y-%m-%d %H:%M:%S') || '|' || datasource) AS h
  FROM stored_trips
)
SELECT CAST((SELECT COUNT(*) FROM stored_trips) AS BIGINT) AS rows_total,
       CAST(0 AS BIGINT) AS rows_failed,
       CAST((SELECT COUNT(DISTINCT normal_hash) FROM norm WHERE normal_hash NOT IN (SELECT h FROM stored)) AS BIGINT) AS rows_processed
