-- One row per machine in each usable instance list.
WITH lists AS (
    SELECT DISTINCT capture_id, account_id, captured_at,
           json_extract(TRY_CAST(body AS JSON), '$.data.list[*]') AS items
    FROM fleet_captures
    WHERE endpoint = 'instances' AND capture_id IN (SELECT capture_id FROM {{check_envelopes}} WHERE passed)
), items AS (
    SELECT capture_id, account_id, captured_at,
           (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item
    FROM lists
), typed AS (
    SELECT *, item ->> '$.uuid' AS instance_uuid, item ->> '$.status' AS instance_status,
           (item ->> '$.stopped_at.Valid') = 'true' AS stopped_valid,
           CASE WHEN stopped_valid AND regexp_matches(item ->> '$.stopped_at.Time', 'T.*(Z|[+-][0-9:]+)$')
                THEN TRY_CAST(item ->> '$.stopped_at.Time' AS TIMESTAMPTZ) END AS stopped_time
    FROM items
)
SELECT * EXCLUDE (item) FROM typed
QUALIFY bool_and((json_type(item, '$.uuid') = 'VARCHAR'
              AND json_type(item, '$.status') IN ('NULL', 'VARCHAR')
              AND json_type(item, '$.stopped_at.Valid') = 'BOOLEAN'
              AND (NOT stopped_valid OR stopped_time IS NOT NULL)) IS TRUE) OVER (PARTITION BY capture_id)
