-- Each day count before and after it is raised to the number of known days.
WITH days AS (
    SELECT lower(repository_name) AS name_key, list_date FROM rankings
    UNION SELECT lower(repository_name), first_in_trending FROM entities
    UNION SELECT lower(repository_name), last_in_trending FROM entities
)
SELECT repository_name, e.in_trending_time AS stored_count,
       greatest(e.in_trending_time, count(*)) AS in_trending_time, count(*) > e.in_trending_time AS changed
FROM entities AS e JOIN days ON name_key = lower(repository_name)
GROUP BY repository_name, e.in_trending_time
