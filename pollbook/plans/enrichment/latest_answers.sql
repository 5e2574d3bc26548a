-- The newest capture per endpoint and repository.
SELECT endpoint, lower(repository_name) AS name_key, capture_id FROM repo_captures
QUALIFY row_number() OVER (PARTITION BY endpoint, name_key ORDER BY captured_at DESC, capture_id DESC) = 1
