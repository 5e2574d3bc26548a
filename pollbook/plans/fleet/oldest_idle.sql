-- The longest idle machine of each fully stopped account.
SELECT account_id, pos, instance_uuid, stopped_time, 'non_gpu' AS payload
FROM {{idle_instances}}
WHERE account_id IN (SELECT account_id FROM {{all_stopped_accounts}} WHERE all_stopped)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY stopped_time, pos) = 1
