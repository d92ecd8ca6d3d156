-- Daily similar-trip groups over the stored trips and those a load of all landed files adds.
WITH trimmed AS (
  SELECT *,
    regexp_replace(region, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS r,
    regexp_replace(datasource, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ds,
    regexp_replace(origin_coord, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS oc,
    regexp_replace(destination_coord, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS dc,
    regexp_replace(datetime, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS dtm
  FROM landed_trips
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(oc, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\)$') THEN TRY_CAST(regexp_extract(oc, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\)$', 1) AS DOUBLE) END AS o_lon,
    CASE WHEN regexp_full_match(oc, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\)$') THEN TRY_CAST(regexp_extract(oc, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\)$', 2) AS DOUBLE) END AS o_lat,
    CASE WHEN regexp_full_match(dc, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\)$') THEN TRY_CAST(regexp_extract(dc, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\)$', 1) AS DOUBLE) END AS d_lon,
    CASE WHEN regexp_full_match(dc, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\)$') THEN TRY_CAST(regexp_extract(dc, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\)$', 2) AS DOUBLE) END AS d_lat,
    CASE WHEN regexp_full_match(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$')
          AND CAST(regexp_extract(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) >= 1 AND CAST(regexp_extract(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 4) AS INTEGER) <= 23 AND CAST(regexp_extract(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 6) AS INTEGER) <= 59
          AND TRY(make_date(CAST(regexp_extract(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER), CAST(regexp_extract(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER), CAST(regexp_extract(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER))) IS NOT NULL
         THEN make_timestamp(CAST(regexp_extract(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER), CAST(regexp_extract(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER), CAST(regexp_extract(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER), CAST(regexp_extract(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 4) AS INTEGER), CAST(regexp_extract(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 5) AS INTEGER), CAST(regexp_extract(dtm, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 6) AS INTEGER)) END AS ts
  FROM trimmed
), classified AS (
  SELECT *,
    'POINT (' || CAST(o_lon AS VARCHAR) || ' ' || CAST(o_lat AS VARCHAR) || ')' AS o_wkt,
    'POINT (' || CAST(d_lon AS VARCHAR) || ' ' || CAST(d_lat AS VARCHAR) || ')' AS d_wkt,
    CASE WHEN r IS NULL OR r = '' THEN 'empty_region'
         WHEN ds IS NULL OR ds = '' THEN 'empty_datasource'
         WHEN length(r) > 255 OR length(ds) > 255 THEN 'too_long'
         WHEN o_lon IS NULL THEN 'bad_origin'
         WHEN d_lon IS NULL THEN 'bad_destination'
         WHEN NOT (o_lon BETWEEN -180 AND 180 AND o_lat BETWEEN -90 AND 90) THEN 'origin_out_of_range'
         WHEN NOT (d_lon BETWEEN -180 AND 180 AND d_lat BETWEEN -90 AND 90) THEN 'destination_out_of_range'
         WHEN ts IS NULL THEN 'bad_datetime'
    END AS reject_reason
  FROM parsed
), hashed AS (
  SELECT *,
    CASE WHEN reject_reason IS NULL THEN sha256(r || '|' || o_wkt || '|' || d_wkt || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S') || '|' || ds) END AS row_hash,
    CASE WHEN reject_reason IS NULL THEN sha256(r || '|' || oc || '|' || dc || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S') || '|' || ds) END AS row_hash_as_sent
  FROM classified
), loadable AS (
  SELECT file_id, job_id, landed_at, CASE WHEN execution_mode IS NULL THEN 'local' ELSE lower(regexp_replace(execution_mode, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END AS mode
  FROM landed_files
  WHERE lower(original_filename) LIKE '%.csv' AND CASE WHEN execution_mode IS NULL THEN 'local' ELSE lower(regexp_replace(execution_mode, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END IN ('local', 'spark') AND COALESCE(header_line IS NOT NULL AND list_sort(list_distinct(list_transform(
            string_split(regexp_replace(regexp_replace(header_line, '^' || chr(65279), ''), chr(13) || '$', ''), ','),
            lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END)))
          = ['datasource', 'datetime', 'destination_coord', 'origin_coord', 'region'], false)
), owned AS (
  SELECT h.*, l.job_id, l.landed_at,
    ROW_NUMBER() OVER (PARTITION BY h.row_hash ORDER BY l.landed_at, h.file_id, h.line_no) AS copy_no
  FROM hashed h JOIN loadable l USING (file_id)
  WHERE h.reject_reason IS NULL
), stored_hash AS (
  SELECT sha256(region || '|' || origin_wkt || '|' || destination_wkt || '|' || strftime(trip_ts, '%Y-%m-%d %H:%M:%S') || '|' || datasource) AS row_hash
  FROM stored_trips
), fresh AS (
  SELECT * FROM owned WHERE copy_no = 1 AND row_hash NOT IN (SELECT row_hash FROM stored_hash)
), pts AS (
  SELECT region, trip_ts,
    CAST(regexp_extract(origin_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 1) AS DOUBLE) AS origin_lon,
    CAST(regexp_extract(origin_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 2) AS DOUBLE) AS origin_lat,
    CAST(regexp_extract(destination_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 1) AS DOUBLE) AS destination_lon,
    CAST(regexp_extract(destination_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 2) AS DOUBLE) AS destination_lat
  FROM stored_trips
  UNION ALL
  SELECT r, ts, o_lon, o_lat, d_lon, d_lat FROM fresh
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
SELECT region, origin_geohash, destination_geohash, time_bucket, week_start, day_date, CAST(COUNT(*) AS BIGINT) AS trip_count
FROM cells
GROUP BY 1, 2, 3, 4, 5, 6
