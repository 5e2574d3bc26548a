-- Each owner's month.
WITH plays AS (SELECT *, date_trunc('month', play_date)::DATE AS month_start FROM {{plays}}),
months AS (
    SELECT owner_id, month_start, sum(playtime)::BIGINT AS total_minutes, count(DISTINCT appid) AS games,
           count(DISTINCT play_date) AS active_days
    FROM plays GROUP BY ALL
), islands AS (
    SELECT *, play_date - dense_rank() OVER (PARTITION BY owner_id ORDER BY play_date)::INT AS island FROM plays
), streaks AS (
    SELECT owner_id, month_start, max(days) AS longest_streak
    FROM (SELECT owner_id, month_start, island, count(DISTINCT play_date) AS days FROM islands GROUP BY ALL)
    GROUP BY ALL
), favourites AS (
    SELECT owner_id, month_start, appid AS top_appid, sum(playtime)::BIGINT AS top_minutes
    FROM plays GROUP BY owner_id, month_start, appid
    QUALIFY row_number() OVER (PARTITION BY owner_id, month_start ORDER BY top_minutes DESC, appid) = 1
)
SELECT * FROM months JOIN streaks USING (owner_id, month_start) JOIN favourites USING (owner_id, month_start)
