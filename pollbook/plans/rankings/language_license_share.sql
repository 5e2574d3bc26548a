-- Each week's listed repositories by language and license.
WITH counted AS (
    SELECT week_start, ['both', 'language', 'license', 'total'][grouping(repo_language, license) + 1] AS grain,
           repo_language, license, count(*) AS repositories
    FROM (SELECT DISTINCT week_start, name_key FROM {{listed_names}})
    LEFT JOIN entities ON name_key = lower(repository_name)
    GROUP BY week_start, CUBE (repo_language, license)
)
SELECT *, repositories / sum(repositories) OVER (PARTITION BY week_start, grain) AS share FROM counted
