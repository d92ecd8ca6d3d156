-- Stored trips in the five-column input format, exponents written out as plain decimals.
SELECT trip_id, region,
       CASE WHEN regexp_matches(lower(origin_wkt), '[0-9]e[-+]?[0-9]') AND regexp_matches(origin_wkt, '^POINT \((\S+) (\S+)\)$') THEN 'POINT (' || CASE WHEN lower(regexp_extract(origin_wkt, '^POINT \((\S+) (\S+)\)$', 1)) NOT LIKE '%e%' THEN regexp_extract(origin_wkt, '^POINT \((\S+) (\S+)\)$', 1) WHEN CAST(CAST(regexp_extract(origin_wkt, '^POINT \((\S+) (\S+)\)$', 1) AS DOUBLE) AS VARCHAR) NOT LIKE '%e%' THEN CAST(CAST(regexp_extract(origin_wkt, '^POINT \((\S+) (\S+)\)$', 1) AS DOUBLE) AS VARCHAR) ELSE format('{:.{}f}', CAST(regexp_extract(origin_wkt, '^POINT \((\S+) (\S+)\)$', 1) AS DOUBLE), greatest(1, length(replace(replace(split_part(CAST(CAST(regexp_extract(origin_wkt, '^POINT \((\S+) (\S+)\)$', 1) AS DOUBLE) AS VARCHAR), 'e', 1), '-', ''), '.', '')) - 1 - CAST(split_part(CAST(CAST(regexp_extract(origin_wkt, '^POINT \((\S+) (\S+)\)$', 1) AS DOUBLE) AS VARCHAR), 'e', 2) AS INTEGER))) END || ' ' || CASE WHEN lower(regexp_extract(origin_wkt, '^POINT \((\S+) (\S+)\)$', 2)) NOT LIKE '%e%' THEN regexp_extract(origin_wkt, '^POINT \((\S+) (\S+)\)$', 2) WHEN CAST(CAST(regexp_extract(origin_wkt, '^POINT \((\S+) (\S+)\)$', 2) AS DOUBLE) AS VARCHAR) NOT LIKE '%e%' THEN CAST(CAST(regexp_extract(origin_wkt, '^POINT \((\S+) (\S+)\)$', 2) AS DOUBLE) AS VARCHAR) ELSE format('{:.{}f}', CAST(regexp_extract(origin_wkt, '^POINT \((\S+) (\S+)\)$', 2) AS DOUBLE), greatest(1, length(replace(replace(split_part(CAST(CAST(regexp_extract(origin_wkt, '^POINT \((\S+) (\S+)\)$', 2) AS DOUBLE) AS VARCHAR), 'e', 1), '-', ''), '.', '')) - 1 - CAST(split_part(CAST(CAST(regexp_extract(origin_wkt, '^POINT \((\S+) (\S+)\)$', 2) AS DOUBLE) AS VARCHAR), 'e', 2) AS INTEGER))) END || ')' ELSE origin_wkt END AS origin_coord,
       CASE WHEN regexp_matches(lower(destination_wkt), '[0-9]e[-+]?[0-9]') AND regexp_matches(destination_wkt, '^POINT \((\S+) (\S+)\)$') THEN 'POINT (' || CASE WHEN lower(regexp_extract(destination_wkt, '^POINT \((\S+) (\S+)\)$', 1)) NOT LIKE '%e%' THEN regexp_extract(destination_wkt, '^POINT \((\S+) (\S+)\)$', 1) WHEN CAST(CAST(regexp_extract(destination_wkt, '^POINT \((\S+) (\S+)\)$', 1) AS DOUBLE) AS VARCHAR) NOT LIKE '%e%' THEN CAST(CAST(regexp_extract(destination_wkt, '^POINT \((\S+) (\S+)\)$', 1) AS DOUBLE) AS VARCHAR) ELSE format('{:.{}f}', CAST(regexp_extract(destination_wkt, '^POINT \((\S+) (\S+)\)$', 1) AS DOUBLE), greatest(1, length(replace(replace(split_part(CAST(CAST(regexp_extract(destination_wkt, '^POINT \((\S+) (\S+)\)$', 1) AS DOUBLE) AS VARCHAR), 'e', 1), '-', ''), '.', '')) - 1 - CAST(split_part(CAST(CAST(regexp_extract(destination_wkt, '^POINT \((\S+) (\S+)\)$', 1) AS DOUBLE) AS VARCHAR), 'e', 2) AS INTEGER))) END || ' ' || CASE WHEN lower(regexp_extract(destination_wkt, '^POINT \((\S+) (\S+)\)$', 2)) NOT LIKE '%e%' THEN regexp_extract(destination_wkt, '^POINT \((\S+) (\S+)\)$', 2) WHEN CAST(CAST(regexp_extract(destination_wkt, '^POINT \((\S+) (\S+)\)$', 2) AS DOUBLE) AS VARCHAR) NOT LIKE '%e%' THEN CAST(CAST(regexp_extract(destination_wkt, '^POINT \((\S+) (\S+)\)$', 2) AS DOUBLE) AS VARCHAR) ELSE format('{:.{}f}', CAST(regexp_extract(destination_wkt, '^POINT \((\S+) (\S+)\)$', 2) AS DOUBLE), greatest(1, length(replace(replace(split_part(CAST(CAST(regexp_extract(destination_wkt, '^POINT \((\S+) (\S+)\)$', 2) AS DOUBLE) AS VARCHAR), 'e', 1), '-', ''), '.', '')) - 1 - CAST(split_part(CAST(CAST(regexp_extract(destination_wkt, '^POINT \((\S+) (\S+)\)$', 2) AS DOUBLE) AS VARCHAR), 'e', 2) AS INTEGER))) END || ')' ELSE destination_wkt END AS destination_coord,
       strftime(trip_ts, '%Y-%m-%d %H:%M:%S') AS datetime,
       datasource
FROM stored_trips
