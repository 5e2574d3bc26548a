-- Lifetime statistics per repository, with the time of its last sighting.
SELECT * EXCLUDE (sightings, days) FROM {{sighting_statistics}}
