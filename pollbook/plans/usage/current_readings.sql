-- The readings of each owner's newest poll.
SELECT * FROM {{overwrite_snapshot}} WHERE appid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY owner_id, appid ORDER BY pos) = 1
