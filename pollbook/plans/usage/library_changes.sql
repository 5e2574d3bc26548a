-- The games added, removed and renamed between polls.
WITH readings AS {{readings}},
steps AS (
    SELECT *, lag(captured_at) OVER (PARTITION BY owner_id ORDER BY captured_at) AS previous_at
    FROM (SELECT DISTINCT owner_id, captured_at FROM usage_snapshots)
    QUALIFY previous_at IS NOT NULL
), later AS (
    SELECT steps.*, appid, game_name, pos FROM steps JOIN readings USING (owner_id, captured_at)
), earlier AS (
    SELECT steps.*, appid, game_name, pos
    FROM steps JOIN readings ON steps.owner_id = readings.owner_id AND previous_at = readings.captured_at
)
SELECT owner_id, captured_at, appid,
       CASE WHEN earlier.pos IS NULL THEN 'added' WHEN later.pos IS NULL THEN 'removed'
            WHEN lower(earlier.game_name) <> lower(later.game_name) THEN 'renamed' END AS change_type,
       earlier.game_name AS old_name, later.game_name AS new_name, previous_at
FROM earlier FULL JOIN later USING (owner_id, captured_at, previous_at, appid)
WHERE change_type IS NOT NULL
