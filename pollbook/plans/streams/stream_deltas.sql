-- The backfill of those snapshot rows that were newer than everything that had arrived before them.
WITH in_time AS (
    SELECT * FROM usage_snapshots
    QUALIFY (captured_at <= max(captured_at) OVER (PARTITION BY owner_id, appid ORDER BY landed_at, captured_at, pos
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
)
SELECT * FROM (WITH usage_snapshots AS (FROM in_time) FROM {{backfill_deltas}})
