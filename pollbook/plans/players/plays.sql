-- Positive increments other than opening balances.
SELECT *, (create_time AT TIME ZONE 'UTC')::DATE AS play_date, date_trunc('week', play_date)::DATE AS week_start
FROM usage_ledger
WHERE appid IS NOT NULL
QUALIFY create_time > min(create_time) OVER (PARTITION BY owner_id, appid) AND playtime > 0
