-- Stored rows whose canonical fingerprint another stored row shares.
WITH norm AS (
  SELECT trip_id,
    sha256(region || '|'
      || 'POINT (' || CAST(CAST(regexp_extract(origin_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 1) AS DOUBLE) AS VARCHAR) || ' '
      || CAST(CAST(regexp_extract(origin_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 2) AS DOUBLE) AS VARCHAR) || ')' || '|'
      || 'POINT (' || CAST(CAST(regexp_extract(destination_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 1) AS DOUBLE) AS VARCHAR) || ' '
      || CAST(CAST(regexp_extract(destination_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 2) AS DOUBLE) AS VARCHAR) || ')' || '|'
      || strftime(trip_ts, '%Y-%m-%d %H:%M:%S') || '|' || datasource) AS normal_hash
  FROM stored_trips
), counted AS (
  SELECT *, COUNT(*) OVER (PARTITION BY normal_hash) AS copies FROM norm
)
SELECT trip_id, normal_hash, CAST(copies AS BIGINT) AS copies FROM counted WHERE copies > 1
