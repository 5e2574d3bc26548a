-- The repositories to fetch again, and why.
SELECT repository_name,
       CASE WHEN ai_summary IS NULL THEN 'no_summary'
            WHEN last_flush_time IS NULL THEN 'never_refreshed'
            WHEN last_flush_time < 1710457200 - 20 * 86400 AND last_in_trending = '2024-03-14' THEN 'stale'
       END AS reason,
       last_flush_time
FROM entities
WHERE reason IS NOT NULL
