-- One row per game in each usable library response.
SELECT capture_id, owner_id, captured_at, (generate_subscripts(games, 1) - 1)::INT AS pos,
       unnest(games) ->> 'appid' AS appid,
       unnest(games) ->> 'name' AS game_name,
       unnest(games) ->> 'img_icon_url' AS img_icon_url,
       (unnest(games) ->> 'playtime_forever')::BIGINT AS playtime_forever,
       (unnest(games) ->> 'playtime_windows_forever')::BIGINT AS playtime_windows_forever,
       (unnest(games) ->> 'playtime_mac_forever')::BIGINT AS playtime_mac_forever,
       (unnest(games) ->> 'playtime_linux_forever')::BIGINT AS playtime_linux_forever,
       (unnest(games) ->> 'rtime_last_played')::BIGINT AS rtime_last_played
FROM {{accepted_libraries}}
