-- Each detail response as usable, gone or worth a retry, by the current and the legacy rule.
SELECT capture_id, repository_name,
       CASE WHEN http_status IN (404, 410) THEN 'gone'
            WHEN http_status = 200 AND json_type(doc) = 'OBJECT' AND NOT json_exists(doc, '$.message') THEN 'ok'
            ELSE 'retry' END AS outcome,
       CASE WHEN json_exists(doc, '$.message') THEN 'gone'
            WHEN json_type(doc) = 'OBJECT' THEN 'ok'
            ELSE 'retry' END AS outcome_compat
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM repo_captures WHERE endpoint = 'detail')
