-- Each list's newest ranking with what is stored about its repositories.
SELECT spoken_language, list_language, list_date, sort_index, r.repository_name, repo_star, repo_star_today,
       repo_language, license, about, ai_summary,
       coalesce(first_in_trending = list_date, false) AS is_new, delete_time IS NOT NULL AS is_deleted
FROM rankings AS r LEFT JOIN entities AS e ON lower(r.repository_name) = lower(e.repository_name)
QUALIFY list_date = max(list_date) OVER (PARTITION BY spoken_language, list_language)
