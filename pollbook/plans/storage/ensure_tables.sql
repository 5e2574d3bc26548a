-- The rows of each catalog table, and how many of them hold a default.
WITH unknown AS (
    SELECT count(DISTINCT lower(repository_name)) AS names FROM rankings
    WHERE lower(repository_name) NOT IN (SELECT lower(repository_name) FROM entities)
)
SELECT 'rankings' AS table_name, count(*) AS row_count,
       count(*) FILTER (spoken_language = 'any') AS default_rows
FROM rankings
UNION ALL
SELECT 'entities', count(*) + (FROM unknown), count(*) FILTER (in_trending_time = 0) + (FROM unknown)
FROM entities
UNION ALL
SELECT 'usage_ledger', count(*), 0 FROM usage_ledger
