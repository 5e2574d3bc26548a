-- Minutes per game, day and platform, with subtotals.
WITH summed AS (
    SELECT ['game_day', 'game', 'day', 'total'][grouping(appid, play_date) + 1] AS grain, appid, play_date,
           coalesce(sum(COLUMNS('^playtime')), 0)::BIGINT, count(DISTINCT owner_id) AS owners
    FROM {{plays}}
    GROUP BY CUBE (appid, play_date)
    HAVING count(*) > 0
)
SELECT * EXCLUDE (owners), playtime - playtime_windows - playtime_mac - playtime_linux AS playtime_other, owners
FROM summed
