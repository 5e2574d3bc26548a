-- Each successful wake-up against the first usable instance list from more than 15 minutes later.
WITH passed AS (
    SELECT DISTINCT * FROM fleet_captures WHERE capture_id IN (SELECT capture_id FROM {{check_envelopes}} WHERE passed)
), machines AS {{flatten_instances}},
lists AS (
    FROM passed
    WHERE endpoint = 'instances'
      AND (capture_id IN (SELECT capture_id FROM machines) OR (TRY_CAST(body AS JSON) -> '$.data.list') = '[]')
)
SELECT w.capture_id, w.account_id, w.instance_uuid, w.captured_at AS woken_at, l.captured_at AS checked_at,
       m.instance_status, m.stopped_time,
       CASE WHEN l.capture_id IS NULL THEN 'unchecked'
            WHEN m.pos IS NULL THEN 'missing'
            WHEN m.instance_status IS DISTINCT FROM 'shutdown' THEN 'not_stopped'
            WHEN m.stopped_time >= w.captured_at THEN 'renewed'
            ELSE 'not_renewed' END AS outcome
FROM passed AS w
LEFT JOIN lists AS l ON l.account_id = w.account_id AND l.captured_at > w.captured_at + INTERVAL 15 MINUTES
LEFT JOIN machines AS m ON m.capture_id = l.capture_id AND m.instance_uuid = w.instance_uuid
WHERE w.endpoint = 'power_on' AND w.instance_uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY w.capture_id ORDER BY l.captured_at, l.capture_id DESC, m.pos) = 1
