-- The lifetime counters after every booking.
SELECT ledger_id, owner_id, appid, create_time AS valid_from, lead(create_time) OVER game AS valid_to,
       (sum(playtime) OVER game)::BIGINT AS playtime_forever,
       (sum(playtime_windows) OVER game)::BIGINT AS playtime_windows_forever,
       (sum(playtime_mac) OVER game)::BIGINT AS playtime_mac_forever,
       (sum(playtime_linux) OVER game)::BIGINT AS playtime_linux_forever,
       max(rtime_last_played) OVER game AS rtime_last_played
FROM usage_ledger
WHERE appid IS NOT NULL
WINDOW game AS (PARTITION BY owner_id, appid ORDER BY create_time, ledger_id)
