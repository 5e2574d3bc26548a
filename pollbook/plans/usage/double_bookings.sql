-- Bookings that stand in the ledger more than once.
WITH repeats AS (
    SELECT *, min(ledger_id) OVER (PARTITION BY owner_id, appid, create_time, playtime, playtime_windows,
                                                playtime_mac, playtime_linux, rtime_last_played) AS first_ledger_id
    FROM usage_ledger
    WHERE appid IS NOT NULL
    QUALIFY ledger_id <> first_ledger_id
)
SELECT owner_id, appid, create_time, first_ledger_id, count(*) AS extra_rows,
       coalesce(sum(playtime), 0)::BIGINT AS extra_minutes
FROM repeats
GROUP BY ALL
