-- Readings that would book wrong or delayed increments.
WITH compared AS (
    SELECT *, playtime_forever - lag(playtime_forever) OVER game AS growth,
           epoch(captured_at) - epoch(lag(captured_at) OVER game) AS elapsed,
           lag(rtime_last_played) OVER game AS previous_marker
    FROM {{readings}}
    WINDOW game AS (PARTITION BY owner_id, appid ORDER BY captured_at)
), tested AS (
    SELECT owner_id, appid, captured_at,
           unnest([if(growth < 0, 'counter_reset', NULL),
                   if(growth * 60 > elapsed, 'too_fast', NULL),
                   if(growth > 0 AND rtime_last_played = previous_marker, 'silent_growth', NULL),
                   if(rtime_last_played < previous_marker, 'marker_fell', NULL),
                   if(rtime_last_played > epoch(captured_at), 'marker_in_future', NULL)]) AS anomaly,
           growth
    FROM compared
)
SELECT * FROM tested WHERE anomaly IS NOT NULL
