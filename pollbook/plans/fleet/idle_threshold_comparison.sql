-- The polls that each idle threshold would turn into a wake-up, and those that would be blocked.
WITH polls AS (
    SELECT account_id, captured_at, threshold_days,
           bool_and(instance_status IS NOT DISTINCT FROM 'shutdown') AS stopped,
           bool_or(stopped_valid AND stopped_time < captured_at - to_hours(24 * threshold_days)) AS idle
    FROM (SELECT *, unnest([1, 2, 4, 7, 14]) AS threshold_days FROM instance_states)
    GROUP BY account_id, captured_at, threshold_days
)
SELECT (captured_at AT TIME ZONE 'UTC')::DATE AS poll_date, threshold_days, count(*) AS captures,
       count(*) FILTER (idle AND stopped) AS with_target, count(*) FILTER (idle AND NOT stopped) AS blocked
FROM polls
GROUP BY ALL
