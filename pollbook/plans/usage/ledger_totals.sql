-- The lifetime counters and highest marker of each owner and game.
SELECT owner_id, appid, sum(playtime)::BIGINT AS playtime, sum(playtime_windows)::BIGINT AS playtime_windows,
       sum(playtime_mac)::BIGINT AS playtime_mac, sum(playtime_linux)::BIGINT AS playtime_linux,
       max(rtime_last_played) AS rtime_last_played, count(*) AS ledger_rows
FROM usage_ledger
GROUP BY owner_id, appid
