-- The machines of the instance lists in which everything is shut down.
SELECT * FROM {{flatten_instances}}
QUALIFY bool_and(instance_status IS NOT DISTINCT FROM 'shutdown') OVER (PARTITION BY capture_id)
