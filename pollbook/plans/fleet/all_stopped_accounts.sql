-- Whether each account is shut down completely.
SELECT account_id, captured_at, count(*) AS instances, count(*) FILTER (blocks) AS blockers,
       blockers = 0 AS all_stopped, first(instance_uuid ORDER BY pos) FILTER (blocks) AS first_blocker
FROM (SELECT *, instance_status IS DISTINCT FROM 'shutdown' AS blocks FROM {{current_instances}})
GROUP BY account_id, captured_at
