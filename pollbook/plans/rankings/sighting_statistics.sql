-- Everything that is known about each repository from its sightings.
SELECT lower(repository_name) AS name_key,
       first(repository_name ORDER BY captured_at, capture_id, sort_index) AS repository_name,
       first(repo_language ORDER BY captured_at, capture_id, sort_index) AS repo_language,
       last(repo_star ORDER BY captured_at, capture_id, sort_index) AS star_num,
       last(repo_fork ORDER BY captured_at, capture_id, sort_index) AS fork_num,
       max(captured_at) AS last_seen_at, min(day) AS first_in_trending, max(day) AS last_in_trending,
       min(sort_index) AS top_in_trending, count(DISTINCT day) AS in_trending_time, count(*) AS sightings,
       list(DISTINCT day) AS days
FROM (SELECT DISTINCT *, (captured_at AT TIME ZONE 'UTC')::DATE AS day FROM observations)
GROUP BY 1
