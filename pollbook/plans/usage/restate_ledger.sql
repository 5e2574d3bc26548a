-- The ledger without double bookings, whose values go to the next booking that has a value in their column.
WITH numbered AS (
    SELECT *, appid IS NULL OR ledger_id = min(ledger_id) OVER booking AS is_kept,
           if(appid IS NULL, 0, count(*) OVER booking - 1) AS removed_copies
    FROM usage_ledger
    WINDOW booking AS (PARTITION BY owner_id, appid, create_time, playtime, playtime_windows, playtime_mac,
                                    playtime_linux, rtime_last_played)
), cells AS (
    UNPIVOT numbered ON playtime, playtime_windows, playtime_mac, playtime_linux INTO NAME counter VALUE minutes
), moves AS (
    SELECT removed.counter, removed.minutes, first(kept.ledger_id ORDER BY kept.create_time, kept.ledger_id) AS receiver
    FROM cells AS removed JOIN cells AS kept USING (owner_id, appid, counter)
    WHERE NOT removed.is_kept AND kept.is_kept AND kept.create_time > removed.create_time
    GROUP BY removed.ledger_id, removed.counter, removed.minutes
), received AS (
    SELECT ledger_id,
           coalesce(sum(minutes) FILTER (counter = 'playtime'), 0)::BIGINT AS total,
           coalesce(sum(minutes) FILTER (counter = 'playtime_windows'), 0)::BIGINT AS windows,
           coalesce(sum(minutes) FILTER (counter = 'playtime_mac'), 0)::BIGINT AS mac,
           coalesce(sum(minutes) FILTER (counter = 'playtime_linux'), 0)::BIGINT AS linux
    FROM usage_ledger LEFT JOIN moves ON receiver = ledger_id
    GROUP BY ledger_id
)
SELECT numbered.* EXCLUDE (is_kept) REPLACE (
           playtime + total AS playtime, playtime_windows + windows AS playtime_windows,
           playtime_mac + mac AS playtime_mac, playtime_linux + linux AS playtime_linux),
       [total, windows, mac, linux] != [0, 0, 0, 0] AS adjusted
FROM numbered JOIN received USING (ledger_id)
WHERE is_kept
