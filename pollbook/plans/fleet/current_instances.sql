-- The distinct rows of each account's newest poll.
SELECT DISTINCT * FROM instance_states QUALIFY captured_at = max(captured_at) OVER (PARTITION BY account_id)
