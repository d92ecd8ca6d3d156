-- Files whose header and records repeat an earlier upload, with the first such file.
WITH bodies AS (
  SELECT t.file_id,
    string_agg(concat_ws(chr(31), CAST(t.line_no AS VARCHAR), CASE WHEN t.region IS NULL THEN chr(0) ELSE 'v' || t.region END, CASE WHEN t.origin_coord IS NULL THEN chr(0) ELSE 'v' || t.origin_coord END, CASE WHEN t.destination_coord IS NULL THEN chr(0) ELSE 'v' || t.destination_coord END, CASE WHEN t.datetime IS NULL THEN chr(0) ELSE 'v' || t.datetime END, CASE WHEN t.datasource IS NULL THEN chr(0) ELSE 'v' || t.datasource END), chr(30)
               ORDER BY t.line_no, t.region, t.origin_coord, t.destination_coord, t.datetime, t.datasource) AS body
  FROM landed_trips t GROUP BY t.file_id
), content AS (
  SELECT f.file_id, f.landed_at, f.header_line IS NULL AS no_header, COALESCE(f.header_line, '') AS header,
         COALESCE(b.body, '') AS body
  FROM landed_files f LEFT JOIN bodies b USING (file_id)
), ranked AS (
  SELECT file_id,
    FIRST_VALUE(file_id) OVER (PARTITION BY no_header, header, body ORDER BY landed_at, file_id) AS first_file_id,
    ROW_NUMBER() OVER (PARTITION BY no_header, header, body ORDER BY landed_at, file_id) AS n
  FROM content
)
SELECT file_id, first_file_id FROM ranked WHERE n > 1
