-- A shutdown 15 minutes after each successful wake-up, on a clock eight hours ahead of UTC.
SELECT c.account_id, instance_uuid, captured_at AS woken_at,
       strftime((captured_at AT TIME ZONE 'UTC') + INTERVAL '8 hours 15 minutes', '%Y-%m-%d %H:%M') AS shutdown_at
FROM fleet_captures AS c JOIN {{check_envelopes}} USING (capture_id)
WHERE c.endpoint = 'power_on' AND instance_uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.account_id, instance_uuid ORDER BY captured_at DESC, capture_id DESC) = 1
    AND passed
