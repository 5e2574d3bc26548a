-- How often owners' main game of the day changed from one game to another.
WITH main_games AS (
    SELECT owner_id, play_date, appid FROM {{plays}} GROUP BY owner_id, play_date, appid
    QUALIFY row_number() OVER (PARTITION BY owner_id, play_date ORDER BY sum(playtime) DESC, appid) = 1
)
SELECT source, appid AS target, count(*) AS weight
FROM (SELECT appid, lag(appid) OVER (PARTITION BY owner_id ORDER BY play_date) AS source FROM main_games)
WHERE source <> appid
GROUP BY ALL
