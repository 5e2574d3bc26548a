-- The rankings rows of each slice's newest page.
SELECT DISTINCT spoken_language, list_language, (captured_at AT TIME ZONE 'UTC')::DATE AS list_date,
       sort_index, repository_name, repo_star, repo_star_today
FROM observations
QUALIFY rank() OVER (PARTITION BY spoken_language, list_language, list_date
                     ORDER BY captured_at DESC, capture_id DESC) = 1
