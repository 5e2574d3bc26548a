-- The runs of equal status of each machine.
WITH readings AS (
    SELECT * FROM instance_states WHERE instance_uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, instance_uuid, captured_at ORDER BY pos) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, instance_uuid ORDER BY captured_at)
            - row_number() OVER (PARTITION BY account_id, instance_uuid, instance_status ORDER BY captured_at)
                  AS island
    FROM readings
)
SELECT account_id, instance_uuid, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       lead(min(captured_at)) OVER (PARTITION BY account_id, instance_uuid ORDER BY min(captured_at)) AS ended_at,
       instance_status, count(*) AS readings
FROM islands
GROUP BY account_id, instance_uuid, instance_status, island
