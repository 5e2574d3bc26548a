-- Each list's changes since its previous stored day.
WITH ranks AS (
    SELECT spoken_language, list_language, list_date AS day, name_key, min(sort_index) AS place
    FROM {{listed_names}} GROUP BY ALL
), steps AS (
    SELECT *, lag(list_date) OVER (PARTITION BY spoken_language, list_language ORDER BY list_date) AS previous_date
    FROM (SELECT DISTINCT spoken_language, list_language, list_date FROM rankings)
    QUALIFY previous_date IS NOT NULL
), compared AS (
    SELECT spoken_language, list_language, list_date, name_key, previous_date,
           min(place) FILTER (day = list_date) AS current_rank,
           min(place) FILTER (day = previous_date) AS previous_rank
    FROM steps JOIN ranks USING (spoken_language, list_language)
    WHERE day IN (list_date, previous_date)
    GROUP BY ALL
)
SELECT *, CASE WHEN previous_rank IS NULL THEN 'entered' WHEN current_rank IS NULL THEN 'left'
               WHEN current_rank < previous_rank THEN 'up' WHEN current_rank > previous_rank THEN 'down'
               ELSE 'same' END AS movement
FROM compared
