-- Trips of the two top regions.
SELECT trip_id, region FROM stored_trips WHERE region IN (SELECT region FROM stored_trips GROUP BY region ORDER BY COUNT(*) DESC, region LIMIT 2)
