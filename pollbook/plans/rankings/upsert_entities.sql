-- The entities after merging the sightings.
WITH seen AS {{sighting_statistics}}
SELECT e.* REPLACE (
           if(s.last_in_trending >= e.last_in_trending, s.fork_num, e.fork_num) AS fork_num,
           if(s.last_in_trending >= e.last_in_trending, s.star_num, e.star_num) AS star_num,
           least(e.top_in_trending, s.top_in_trending) AS top_in_trending,
           greatest(e.last_in_trending, s.last_in_trending) AS last_in_trending,
           e.in_trending_time + coalesce(len([d FOR d IN s.days IF d > e.last_in_trending]), 0)
               AS in_trending_time),
       e.in_trending_time AS in_trending_time_compat
FROM entities AS e LEFT JOIN seen AS s ON s.name_key = lower(e.repository_name)
UNION ALL BY NAME
SELECT * EXCLUDE (name_key, last_seen_at, sightings, days), 1 AS in_trending_time_compat
FROM seen
WHERE name_key NOT IN (SELECT lower(repository_name) FROM entities)
