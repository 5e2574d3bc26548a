-- The increments that bring the ledger up to the newest polls.
SELECT owner_id, appid, game_name,
       playtime_forever - coalesce(t.playtime, 0) AS playtime,
       playtime_windows_forever - coalesce(t.playtime_windows, 0) AS playtime_windows,
       playtime_mac_forever - coalesce(t.playtime_mac, 0) AS playtime_mac,
       playtime_linux_forever - coalesce(t.playtime_linux, 0) AS playtime_linux,
       s.rtime_last_played
FROM {{current_readings}} AS s LEFT JOIN {{ledger_totals}} AS t USING (owner_id, appid)
WHERE t.rtime_last_played IS NULL OR s.rtime_last_played <> t.rtime_last_played
