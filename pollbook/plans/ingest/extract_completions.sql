-- The summary in each usable answer of the language model.
SELECT capture_id, repository_name,
       regexp_replace(doc ->> '$.choices[0].message.content', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
           AS ai_summary
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM repo_captures WHERE endpoint = 'completion')
WHERE http_status < 400 AND json_type(doc, '$.choices[0].message.content') = 'VARCHAR'
