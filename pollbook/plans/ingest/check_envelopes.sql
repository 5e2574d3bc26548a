-- Whether each response of the machine service succeeded.
SELECT capture_id, account_id, endpoint,
       coalesce(http_status < 400 AND (doc ->> '$.code') = 'Success', false) AS passed,
       CASE WHEN passed THEN NULL
            WHEN json_type(doc, '$.msg') = 'VARCHAR' THEN doc ->> '$.msg'
            ELSE '未知错误' END AS error_message
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM fleet_captures)
