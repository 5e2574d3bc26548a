-- Rankings rows that contradict the stored statistics.
WITH findings AS (
    SELECT name_key, list_date,
           unnest([if(e.repository_name IS NULL, 'no_entity', NULL),
                   if(list_date < first_in_trending, 'before_first', NULL),
                   if(list_date > last_in_trending, 'after_last', NULL),
                   if(sort_index < top_in_trending, 'better_rank', NULL)]) AS finding
    FROM {{listed_names}} LEFT JOIN entities AS e ON name_key = lower(e.repository_name)
)
SELECT name_key, finding, count(*) AS ranking_rows, min(list_date) AS first_date, max(list_date) AS last_date
FROM findings
WHERE finding IS NOT NULL
GROUP BY ALL
