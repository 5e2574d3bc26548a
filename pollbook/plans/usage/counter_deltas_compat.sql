-- The increments of the legacy rule, which books a renamed game once per name.
WITH per_name AS (
    SELECT owner_id, appid, lower(game_name) AS ledger_name, sum(COLUMNS('^playtime'))::BIGINT,
           max(rtime_last_played) AS marker
    FROM usage_ledger GROUP BY 1, 2, 3
)
SELECT owner_id, pos, ledger_name, appid, game_name,
       playtime_forever - coalesce(t.playtime, 0) AS playtime,
       playtime_windows_forever - coalesce(t.playtime_windows, 0) AS playtime_windows,
       playtime_mac_forever - coalesce(t.playtime_mac, 0) AS playtime_mac,
       playtime_linux_forever - coalesce(t.playtime_linux, 0) AS playtime_linux,
       rtime_last_played
FROM {{overwrite_snapshot}} LEFT JOIN per_name AS t USING (owner_id, appid)
WHERE marker IS NULL OR rtime_last_played <> marker
