-- The machines stopped for more than four days.
SELECT account_id, pos, instance_uuid, instance_status, stopped_time,
       floor((1710457200 - epoch(stopped_time)) / 3600)::BIGINT AS idle_hours
FROM {{current_instances}}
WHERE stopped_valid AND stopped_time < '2024-03-10 23:00:00+00'
