-- Distinct owners per game in the last 1, 7 and 28 days.
WITH plays AS {{plays}},
days AS (
    SELECT appid,
           unnest(generate_series(min(play_date), (SELECT max(play_date) FROM plays), INTERVAL 1 DAY))::DATE AS day
    FROM plays GROUP BY appid
)
SELECT days.appid, day AS play_date,
       count(DISTINCT owner_id) FILTER (plays.play_date = day) AS owners_1d,
       count(DISTINCT owner_id) FILTER (plays.play_date > day - 7) AS owners_7d,
       count(DISTINCT owner_id) AS owners_28d
FROM days LEFT JOIN plays ON plays.appid = days.appid AND plays.play_date BETWEEN day - 27 AND day
GROUP BY days.appid, day
