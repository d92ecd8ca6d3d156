-- Header verdict per landed file.
SELECT file_id,
       COALESCE(header_line IS NOT NULL AND list_sort(list_distinct(list_transform(
            string_split(regexp_replace(regexp_replace(header_line, '^' || chr(65279), ''), chr(13) || '$', ''), ','),
            lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END)))
          = ['datasource', 'datetime', 'destination_coord', 'origin_coord', 'region'], false) AS header_ok,
       CASE WHEN COALESCE(header_line IS NOT NULL AND list_sort(list_distinct(list_transform(
            string_split(regexp_replace(regexp_replace(header_line, '^' || chr(65279), ''), chr(13) || '$', ''), ','),
            lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END)))
          = ['datasource', 'datetime', 'destination_coord', 'origin_coord', 'region'], false) THEN NULL
            ELSE 'CSV header must be exactly: [''datasource'', ''datetime'', ''destination_coord'', ''origin_coord'', ''region'']' END
         AS error_message
FROM landed_files
