-- The ten largest star gains per week and programming-language filter.
WITH daily AS (
    SELECT week_start, list_language, name_key, list_date, max(repo_star_today) AS gain, min(sort_index) AS best
    FROM {{listed_names}} GROUP BY ALL
)
SELECT week_start, list_language,
       row_number() OVER (PARTITION BY week_start, list_language
                          ORDER BY sum(gain) DESC, min(best), name_key)::INT AS place,
       name_key, sum(gain)::BIGINT AS stars_gained, count(*) AS days_listed, min(best) AS best_rank
FROM daily
GROUP BY week_start, list_language, name_key
QUALIFY place <= 10
