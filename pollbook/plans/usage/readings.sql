-- One reading per owner, game and poll.
SELECT * FROM usage_snapshots WHERE appid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY owner_id, appid, captured_at ORDER BY pos) = 1
