-- Stored and newly polled lists as one table.
SELECT 'rankings' AS origin, spoken_language, list_language, list_date, sort_index, repository_name,
       repo_star, repo_star_today
FROM rankings
UNION ALL BY NAME
SELECT 'observations' AS origin, (captured_at AT TIME ZONE 'UTC')::DATE AS list_date,
       * EXCLUDE (capture_id, landed_at)
FROM observations
