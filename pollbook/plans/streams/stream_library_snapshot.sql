-- The games in each owner's newest usable library response.
SELECT * FROM {{flatten_owned_games}}
WHERE capture_id IN (
    SELECT capture_id FROM {{accepted_libraries}}
    QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY captured_at DESC, capture_id DESC) = 1)
