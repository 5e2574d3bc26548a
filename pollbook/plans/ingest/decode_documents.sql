-- The text of each usable readme response.
WITH encoded AS (
    SELECT capture_id, repository_name, regexp_replace(doc ->> '$.content', '[\s\v\x85\pZ]', '', 'g') AS content
    FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM repo_captures WHERE endpoint = 'readme')
    WHERE json_type(doc, '$.content') = 'VARCHAR'
)
SELECT capture_id, repository_name, TRY(decode(from_base64(content))) AS readme, length(readme) AS n_chars
FROM encoded
WHERE readme IS NOT NULL
