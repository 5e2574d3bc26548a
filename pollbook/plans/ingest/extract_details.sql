-- The typed columns of each usable detail response.
WITH parsed AS (
    SELECT capture_id, repository_name,
           TRY_CAST(doc ->> '$.forks_count' AS BIGINT) AS fork_num,
           TRY_CAST(doc ->> '$.stargazers_count' AS BIGINT) AS star_num,
           doc ->> '$.license.name' AS license,
           epoch(try_strptime(doc ->> '$.pushed_at', '%Y-%m-%dT%H:%M:%SZ'))::BIGINT AS last_updated,
           epoch(try_strptime(doc ->> '$.created_at', '%Y-%m-%dT%H:%M:%SZ'))::BIGINT AS created_at,
           doc ->> '$.description' AS about,
           doc ->> '$.homepage' AS about_link
    FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM repo_captures WHERE endpoint = 'detail')
    WHERE http_status = 200 AND json_type(doc, '$.message') IS NULL
      AND coalesce(json_type(doc, '$.forks_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(doc, '$.stargazers_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(doc, '$.license'), 'NULL') IN ('NULL', 'OBJECT')
      AND coalesce(json_type(doc, '$.license.name'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(doc, '$.description'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(doc, '$.homepage'), 'NULL') IN ('NULL', 'VARCHAR')
)
SELECT * FROM parsed
WHERE last_updated IS NOT NULL AND created_at IS NOT NULL
  AND (length(license) > 100 OR length(about) > 1000 OR length(about_link) > 255) IS NOT TRUE
