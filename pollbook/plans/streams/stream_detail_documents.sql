-- Each detail response with the readme responses of the following ten minutes.
SELECT DISTINCT detail.capture_id AS detail_id, readme.capture_id AS readme_id,
       lower(detail.repository_name) AS name_key, detail.captured_at AS detail_at, readme.captured_at AS readme_at
FROM repo_captures AS detail
JOIN repo_captures AS readme ON lower(detail.repository_name) = lower(readme.repository_name)
WHERE detail.endpoint = 'detail' AND detail.http_status = 200
  AND readme.endpoint = 'readme' AND readme.http_status = 200
  AND readme.captured_at BETWEEN detail.captured_at AND detail.captured_at + INTERVAL 600 SECONDS
