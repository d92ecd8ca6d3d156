-- One owner record per fingerprint among valid records of loadable files.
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
)
SELECT row_hash, file_id, line_no, job_id FROM owned WHERE copy_no = 1
