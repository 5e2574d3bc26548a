-- Errors and late arrivals per source and hour.
WITH captures AS (
    SELECT DISTINCT 'listing' AS endpoint, * FROM listing_captures
    UNION ALL BY NAME SELECT DISTINCT * FROM repo_captures
    UNION ALL BY NAME SELECT DISTINCT * FROM library_captures
    UNION ALL BY NAME SELECT DISTINCT * FROM fleet_captures
)
SELECT endpoint AS source, date_trunc('hour', captured_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS captures, count(*) FILTER (http_status IS NULL) AS no_response,
       count(*) FILTER (http_status >= 400) AS http_errors,
       count(*) FILTER (http_status IN (403, 429)) AS rate_limited,
       count(*) FILTER (landed_at > captured_at + INTERVAL 1 HOUR) AS late
FROM captures
GROUP BY ALL
