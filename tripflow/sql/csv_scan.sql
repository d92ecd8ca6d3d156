-- Records of files whose header passes, fields as stored.
SELECT file_id, line_no, region, origin_coord, destination_coord, datetime, datasource
FROM landed_trips
WHERE file_id IN (SELECT file_id FROM landed_files WHERE COALESCE(header_line IS NOT NULL AND list_sort(list_distinct(list_transform(
            string_split(regexp_replace(regexp_replace(header_line, '^' || chr(65279), ''), chr(13) || '$', ''), ','),
            lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END)))
          = ['datasource', 'datetime', 'destination_coord', 'origin_coord', 'region'], false))
