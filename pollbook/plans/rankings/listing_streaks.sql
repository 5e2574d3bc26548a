-- Every unbroken run of listed days.
WITH islands AS (
    SELECT *, list_date - dense_rank() OVER (PARTITION BY name_key ORDER BY list_date)::INT AS island
    FROM {{listed_names}}
)
SELECT name_key, row_number() OVER (PARTITION BY name_key ORDER BY island)::INT AS streak_number,
       min(list_date) AS first_day, max(list_date) AS last_day, count(DISTINCT list_date)::INT AS streak_days,
       min(sort_index) AS best_rank, count(DISTINCT (spoken_language, list_language)) AS lists
FROM islands
GROUP BY name_key, island
