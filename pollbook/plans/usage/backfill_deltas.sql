-- The ledger that the history of snapshots implies.
WITH booked AS (
    SELECT *, max(rtime_last_played) OVER (PARTITION BY owner_id, appid ORDER BY captured_at
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS marker
    FROM {{readings}}
    QUALIFY marker IS NULL OR rtime_last_played <> marker
)
SELECT owner_id, appid, captured_at, game_name,
       playtime_forever - lag(playtime_forever, 1, 0 IGNORE NULLS) OVER game AS playtime,
       playtime_windows_forever - lag(playtime_windows_forever, 1, 0 IGNORE NULLS) OVER game AS playtime_windows,
       playtime_mac_forever - lag(playtime_mac_forever, 1, 0 IGNORE NULLS) OVER game AS playtime_mac,
       playtime_linux_forever - lag(playtime_linux_forever, 1, 0 IGNORE NULLS) OVER game AS playtime_linux,
       rtime_last_played
FROM booked
WINDOW game AS (PARTITION BY owner_id, appid ORDER BY captured_at)
