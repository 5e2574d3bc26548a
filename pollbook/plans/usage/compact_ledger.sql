-- The ledger with the rows before February folded into one per owner and game.
SELECT last(ledger_id ORDER BY create_time, ledger_id) AS ledger_id, owner_id, appid,
       last(game_name ORDER BY create_time, ledger_id) AS game_name, sum(COLUMNS('^playtime'))::BIGINT,
       max(rtime_last_played) AS rtime_last_played, max(create_time) AS create_time, count(*) AS folded_rows
FROM usage_ledger
GROUP BY owner_id, appid, if(appid IS NOT NULL AND create_time < '2024-02-01 00:00:00+00', NULL, ledger_id)
