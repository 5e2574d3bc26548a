-- One wake-up action per idle spell.
WITH targets AS (
    SELECT * FROM {{stopped_lists}}
    WHERE stopped_valid AND stopped_time < captured_at - INTERVAL 96 HOURS
    QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY stopped_time, pos) = 1
)
SELECT account_id, instance_uuid, stopped_time, 'non_gpu' AS payload,
       min(captured_at) AS first_due_at, max(captured_at) AS last_due_at, count(*) AS polls
FROM targets
GROUP BY ALL
