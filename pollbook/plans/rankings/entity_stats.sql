-- Lifetime statistics per repository.
SELECT * EXCLUDE (last_seen_at, days) FROM {{sighting_statistics}}
