-- The two regions with most trips, ties to the name that sorts first.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, region) AS BIGINT) AS rank_no,
       region,
       CAST(COUNT(*) AS BIGINT) AS trip_count
FROM stored_trips
GROUP BY region
ORDER BY rank_no
LIMIT 2
