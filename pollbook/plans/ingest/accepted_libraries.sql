-- The library responses in which every game has all its keys, with the right types and lengths.
SELECT capture_id, owner_id, captured_at, json_extract(doc, '$.response.games[*]') AS games
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM library_captures WHERE endpoint = 'owned')
WHERE json_type(doc, '$.response.games') = 'ARRAY'
  AND len(list_filter(games, lambda game: (
        json_type(game, '$.name') IN ('NULL', 'VARCHAR') AND coalesce(length(game ->> 'name'), 0) <= 255
    AND json_type(game, '$.img_icon_url') IN ('NULL', 'VARCHAR')
    AND coalesce(length(game ->> 'img_icon_url'), 0) <= 255
    AND json_type(game, '$.appid') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND json_type(game, '$.playtime_forever') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND json_type(game, '$.playtime_windows_forever') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND json_type(game, '$.playtime_mac_forever') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND json_type(game, '$.playtime_linux_forever') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND json_type(game, '$.rtime_last_played') IN ('NULL', 'BIGINT', 'UBIGINT')) IS NOT TRUE)) = 0
