-- Repeated and null values of the keys that the tables are meant to have.
WITH keys AS (
    SELECT 'ranking_rank' AS check_name,
           [spoken_language, list_language, list_date::VARCHAR, sort_index::VARCHAR] AS parts FROM rankings
    UNION ALL SELECT 'ranking_name',
           [spoken_language, list_language, list_date::VARCHAR, lower(repository_name)] FROM rankings
    UNION ALL SELECT 'entity_name', [lower(repository_name)] FROM entities
    UNION ALL SELECT 'snapshot_game',
           [owner_id::VARCHAR, epoch_us(captured_at)::VARCHAR, appid] FROM usage_snapshots
    UNION ALL SELECT 'ledger_id', [ledger_id::VARCHAR] FROM usage_ledger
    UNION ALL SELECT 'ledger_run', [owner_id::VARCHAR, epoch_us(create_time)::VARCHAR, appid] FROM usage_ledger
    UNION ALL SELECT 'instance',
           [account_id::VARCHAR, epoch_us(captured_at)::VARCHAR, instance_uuid] FROM instance_states
)
SELECT check_name, array_to_string([coalesce(part, '<null>') FOR part IN parts], '|') AS key_text,
       row_count, list_count(parts) < len(parts) AS has_null
FROM (SELECT check_name, parts, count(*) AS row_count FROM keys GROUP BY ALL)
WHERE row_count > 1 OR has_null
