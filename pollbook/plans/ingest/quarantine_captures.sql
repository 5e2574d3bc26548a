-- Whether each capture is quarantined, and why.
WITH captures AS (
    SELECT 'listing_captures' AS table_name, capture_id, http_status, body FROM listing_captures
    UNION SELECT 'repo_captures', capture_id, http_status, body FROM repo_captures
    UNION SELECT 'library_captures', capture_id, http_status, body FROM library_captures
    UNION SELECT 'fleet_captures', capture_id, http_status, body FROM fleet_captures
), judged AS (
    SELECT *, CASE WHEN http_status IS NULL OR body IS NULL THEN 'no_response'
                   WHEN http_status >= 400 THEN 'http_error'
                   WHEN body = '' THEN 'empty_body'
                   WHEN table_name <> 'listing_captures'
                    AND json_type(TRY_CAST(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'not_json' END AS reason
    FROM captures
)
SELECT table_name, capture_id, reason IS NOT NULL AS quarantined, reason, length(body) AS body_chars FROM judged
