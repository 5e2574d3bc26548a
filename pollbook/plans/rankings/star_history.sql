-- Stars per repository and day, on a straight line between readings.
WITH readings AS (
    SELECT name_key, list_date, max(repo_star)::DOUBLE AS stars FROM {{listed_names}} GROUP BY ALL
), days AS (
    SELECT name_key, unnest(generate_series(min(list_date), max(list_date), INTERVAL 1 DAY))::DATE AS star_date
    FROM readings GROUP BY name_key
)
SELECT d.name_key, star_date,
       a.stars + (b.stars - a.stars) * (star_date - a.list_date) / greatest(b.list_date - a.list_date, 1) AS stars,
       a.list_date = star_date AS observed
FROM days AS d
ASOF JOIN readings AS a ON d.name_key = a.name_key AND star_date >= a.list_date
ASOF JOIN readings AS b ON d.name_key = b.name_key AND star_date <= b.list_date
