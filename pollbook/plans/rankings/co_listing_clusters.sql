-- Connected components of the repositories that share enough slices.
WITH RECURSIVE listed AS (
    SELECT *, count(*) OVER (PARTITION BY name_key) AS slices
    FROM (SELECT DISTINCT name_key, spoken_language, list_language, list_date FROM {{listed_names}})
), links AS MATERIALIZED (
    SELECT a.name_key AS name_key, b.name_key AS partner
    FROM listed AS a JOIN listed AS b USING (spoken_language, list_language, list_date)
    WHERE a.name_key <> b.name_key
    GROUP BY a.name_key, b.name_key, a.slices, b.slices
    HAVING count(*) >= 3 AND 3 * count(*) >= a.slices + b.slices - count(*)
), reachable AS (
    SELECT name_key, name_key AS origin FROM listed
    UNION
    SELECT partner, origin FROM reachable JOIN links USING (name_key)
)
SELECT name_key, min(origin) AS cluster_key, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reachable
GROUP BY name_key
