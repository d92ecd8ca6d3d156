-- Sorted distinct regions of the datasource night_owl_cabs.
SELECT DISTINCT region FROM stored_trips WHERE datasource = 'night_owl_cabs' ORDER BY region
