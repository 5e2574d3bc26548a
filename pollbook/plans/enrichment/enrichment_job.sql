-- The entities after the landed answers have been applied to the stale ones.
WITH candidates AS (SELECT lower(repository_name) AS name_key FROM {{refresh_candidates}}),
fetched AS (SELECT * FROM {{attach_documents}} SEMI JOIN candidates USING (name_key)),
summaries AS (SELECT name_key, ai_summary FROM {{latest_answers}} JOIN {{extract_completions}} USING (capture_id)),
marks AS (SELECT * FROM {{mark_deleted}} WHERE lower(repository_name) IN (FROM candidates))
SELECT e.* REPLACE (
           f.fork_num AS fork_num, f.star_num AS star_num, f.license AS license, f.last_updated AS last_updated,
           f.created_at AS created_at, f.readme AS readme, f.about AS about, f.about_link AS about_link,
           coalesce(nullif(e.ai_summary, ''), s.ai_summary, e.ai_summary) AS ai_summary,
           1710457200 AS last_flush_time)
FROM entities AS e
JOIN fetched AS f ON f.name_key = lower(e.repository_name)
LEFT JOIN summaries AS s ON s.name_key = f.name_key
UNION ALL
SELECT e.* REPLACE (coalesce(marks.delete_time, e.delete_time) AS delete_time)
FROM entities AS e LEFT JOIN marks ON marks.repository_name = e.repository_name
WHERE lower(e.repository_name) NOT IN (SELECT name_key FROM fetched)
