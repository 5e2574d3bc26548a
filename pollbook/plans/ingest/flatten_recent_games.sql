-- One row per field of each recently played game.
WITH games AS (
    SELECT capture_id, owner_id, (generate_subscripts(games, 1) - 1)::INT AS pos, unnest(games) AS game
    FROM (SELECT DISTINCT capture_id, owner_id,
                 json_extract(TRY_CAST(body AS JSON), '$.response.games[*]') AS games
          FROM library_captures WHERE endpoint = 'recent')
)
SELECT capture_id, owner_id, pos, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS field_type,
       CASE WHEN field_type IN ('string', 'boolean') THEN field.value ->> '$' END AS text_value,
       CASE WHEN field_type = 'number' THEN field.value::DOUBLE END AS number_value,
       field.value::VARCHAR AS json_value
FROM games, json_each(game) AS field
WHERE json_type(game) = 'OBJECT'
