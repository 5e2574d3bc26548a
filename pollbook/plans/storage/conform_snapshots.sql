-- Snapshot rows with 32-bit counters, and the columns that do not fit.
SELECT owner_id, captured_at, pos, appid, game_name, img_icon_url,
       TRY_CAST(COLUMNS('^(playtime|rtime)') AS INT),
       TIMESTAMPTZ '2024-03-14 23:00:00+00' AS create_time,
       nullif(concat_ws(',',
           if(length(appid) > 100, 'appid', NULL),
           if(length(game_name) > 255, 'game_name', NULL),
           if(length(img_icon_url) > 255, 'img_icon_url', NULL),
           if(s.playtime_forever NOT BETWEEN low AND high, 'playtime_forever', NULL),
           if(s.playtime_windows_forever NOT BETWEEN low AND high, 'playtime_windows_forever', NULL),
           if(s.playtime_mac_forever NOT BETWEEN low AND high, 'playtime_mac_forever', NULL),
           if(s.playtime_linux_forever NOT BETWEEN low AND high, 'playtime_linux_forever', NULL),
           if(s.rtime_last_played NOT BETWEEN low AND high, 'rtime_last_played', NULL)), '') AS bad_columns
FROM (SELECT DISTINCT *, -2147483648 AS low, 2147483647 AS high FROM usage_snapshots) AS s
