-- Coordinates and six-character geohash cells of each stored trip.
WITH pts AS (
  SELECT *,
    CAST(regexp_extract(origin_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 1) AS DOUBLE) AS origin_lon,
    CAST(regexp_extract(origin_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 2) AS DOUBLE) AS origin_lat,
    CAST(regexp_extract(destination_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 1) AS DOUBLE) AS destination_lon,
    CAST(regexp_extract(destination_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 2) AS DOUBLE) AS destination_lat
  FROM stored_trips
), axes AS (
  SELECT *,
    LEAST(GREATEST(CAST(FLOOR(origin_lon / 0.010986328125) AS BIGINT) + 16384, 0), 32767) AS ox, LEAST(GREATEST(CAST(FLOOR(origin_lat / 0.0054931640625) AS BIGINT) + 16384, 0), 32767) AS oy,
    LEAST(GREATEST(CAST(FLOOR(destination_lon / 0.010986328125) AS BIGINT) + 16384, 0), 32767) AS dx, LEAST(GREATEST(CAST(FLOOR(destination_lat / 0.0054931640625) AS BIGINT) + 16384, 0), 32767) AS dy
  FROM pts
), codes AS (
  SELECT *, ((((ox) >> 0) & 1) << 1) | ((((oy) >> 0) & 1) << 0) | ((((ox) >> 1) & 1) << 3) | ((((oy) >> 1) & 1) << 2) | ((((ox) >> 2) & 1) << 5) | ((((oy) >> 2) & 1) << 4) | ((((ox) >> 3) & 1) << 7) | ((((oy) >> 3) & 1) << 6) | ((((ox) >> 4) & 1) << 9) | ((((oy) >> 4) & 1) << 8) | ((((ox) >> 5) & 1) << 11) | ((((oy) >> 5) & 1) << 10) | ((((ox) >> 6) & 1) << 13) | ((((oy) >> 6) & 1) << 12) | ((((ox) >> 7) & 1) << 15) | ((((oy) >> 7) & 1) << 14) | ((((ox) >> 8) & 1) << 17) | ((((oy) >> 8) & 1) << 16) | ((((ox) >> 9) & 1) << 19) | ((((oy) >> 9) & 1) << 18) | ((((ox) >> 10) & 1) << 21) | ((((oy) >> 10) & 1) << 20) | ((((ox) >> 11) & 1) << 23) | ((((oy) >> 11) & 1) << 22) | ((((ox) >> 12) & 1) << 25) | ((((oy) >> 12) & 1) << 24) | ((((ox) >> 13) & 1) << 27) | ((((oy) >> 13) & 1) << 26) | ((((ox) >> 14) & 1) << 29) | ((((oy) >> 14) & 1) << 28) AS o_code, ((((dx) >> 0) & 1) << 1) | ((((dy) >> 0) & 1) << 0) | ((((dx) >> 1) & 1) << 3) | ((((dy) >> 1) & 1) << 2) | ((((dx) >> 2) & 1) << 5) | ((((dy) >> 2) & 1) << 4) | ((((dx) >> 3) & 1) << 7) | ((((dy) >> 3) & 1) << 6) | ((((dx) >> 4) & 1) << 9) | ((((dy) >> 4) & 1) << 8) | ((((dx) >> 5) & 1) << 11) | ((((dy) >> 5) & 1) << 10) | ((((dx) >> 6) & 1) << 13) | ((((dy) >> 6) & 1) << 12) | ((((dx) >> 7) & 1) << 15) | ((((dy) >> 7) & 1) << 14) | ((((dx) >> 8) & 1) << 17) | ((((dy) >> 8) & 1) << 16) | ((((dx) >> 9) & 1) << 19) | ((((dy) >> 9) & 1) << 18) | ((((dx) >> 10) & 1) << 21) | ((((dy) >> 10) & 1) << 20) | ((((dx) >> 11) & 1) << 23) | ((((dy) >> 11) & 1) << 22) | ((((dx) >> 12) & 1) << 25) | ((((dy) >> 12) & 1) << 24) | ((((dx) >> 13) & 1) << 27) | ((((dy) >> 13) & 1) << 26) | ((((dx) >> 14) & 1) << 29) | ((((dy) >> 14) & 1) << 28) AS d_code FROM axes
), cells AS (
  SELECT *, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((o_code) >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((o_code) >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((o_code) >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((o_code) >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((o_code) >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((o_code) >> 0) & 31) + 1 AS INTEGER), 1) AS origin_geohash, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((d_code) >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((d_code) >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((d_code) >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((d_code) >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((d_code) >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((d_code) >> 0) & 31) + 1 AS INTEGER), 1) AS destination_geohash,
    CASE WHEN hour(trip_ts) < 6 THEN 'night' WHEN hour(trip_ts) < 12 THEN 'morning' WHEN hour(trip_ts) < 18 THEN 'afternoon' ELSE 'evening' END AS time_bucket, CAST(date_trunc('week', trip_ts) AS DATE) AS week_start, CAST(trip_ts AS DATE) AS day_date
  FROM codes
)
SELECT trip_id, origin_lon, origin_lat, destination_lon, destination_lat, origin_geohash, destination_geohash
FROM cells
