-- The ledger against the newest polls.
SELECT owner_id, appid, playtime_forever AS snapshot_minutes, coalesce(playtime, 0) AS ledger_minutes,
       snapshot_minutes - ledger_minutes AS difference,
       CASE WHEN owner_id NOT IN (SELECT owner_id FROM usage_snapshots) THEN 'not_polled'
            WHEN pos IS NULL THEN 'vanished'
            WHEN ledger_rows IS NULL THEN 'new'
            WHEN difference IS NULL THEN 'unknown'
            WHEN difference = 0 THEN 'balanced'
            WHEN t.rtime_last_played IS NULL OR s.rtime_last_played <> t.rtime_last_played THEN 'due'
            ELSE 'held_back' END AS finding
FROM {{current_readings}} AS s FULL JOIN {{ledger_totals}} AS t USING (owner_id, appid)
WHERE appid IS NOT NULL
