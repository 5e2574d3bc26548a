-- The distinct rows of each owner's newest poll.
SELECT DISTINCT * EXCLUDE (landed_at) FROM usage_snapshots
QUALIFY captured_at = max(captured_at) OVER (PARTITION BY owner_id)
