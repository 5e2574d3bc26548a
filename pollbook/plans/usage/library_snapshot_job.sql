-- Each owner's newest library, stored or newly landed.
WITH stored AS {{overwrite_snapshot}},
winners AS (
    SELECT capture_id, owner_id FROM {{accepted_libraries}} AS landed
    WHERE NOT EXISTS (FROM stored WHERE owner_id = landed.owner_id AND captured_at > landed.captured_at)
    QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY captured_at DESC, capture_id DESC) = 1
)
SELECT * FROM stored ANTI JOIN winners USING (owner_id)
UNION ALL BY NAME
SELECT * EXCLUDE (capture_id) FROM {{flatten_owned_games}} SEMI JOIN winners USING (capture_id)
