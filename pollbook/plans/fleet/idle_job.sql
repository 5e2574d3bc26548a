-- Each fully stopped account's wake-up, and its shutdown if it woke.
WITH newest AS (
    SELECT capture_id FROM fleet_captures WHERE endpoint = 'instances'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY captured_at DESC, capture_id DESC) = 1
), targets AS (
    SELECT * FROM {{stopped_lists}} SEMI JOIN newest USING (capture_id)
    WHERE stopped_valid AND stopped_time < '2024-03-10 23:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY stopped_time, pos) = 1
)
SELECT account_id, instance_uuid, stopped_time, 'non_gpu' AS payload,
       coalesce(woken_at >= captured_at, false) AS woken, if(woken, '2024-03-15 07:15', NULL) AS shutdown_at
FROM targets LEFT JOIN {{plan_shutdowns}} USING (account_id, instance_uuid)
