-- Trips with origin or destination inside the box 21.2,48.6,21.4,48.8.
WITH pts AS (
  SELECT *,
    CAST(regexp_extract(origin_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 1) AS DOUBLE) AS o_lon,
    CAST(regexp_extract(origin_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 2) AS DOUBLE) AS o_lat,
    CAST(regexp_extract(destination_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 1) AS DOUBLE) AS d_lon,
    CAST(regexp_extract(destination_wkt, '^POINT \((-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) (-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$', 2) AS DOUBLE) AS d_lat
  FROM stored_trips
), flagged AS (
  SELECT trip_id,
    COALESCE(o_lon BETWEEN 21.2 AND 21.4 AND o_lat BETWEEN 48.6 AND 48.8, false) AS origin_inside,
    COALESCE(d_lon BETWEEN 21.2 AND 21.4 AND d_lat BETWEEN 48.6 AND 48.8, false) AS destination_inside
  FROM pts
)
SELECT * FROM flagged WHERE origin_inside OR destination_inside
