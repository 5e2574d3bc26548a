-- Each repository's deletion mark by the current and the legacy rule.
WITH outcomes AS (
    SELECT name_key, outcome, outcome_compat FROM {{latest_answers}} JOIN {{classify_details}} USING (capture_id)
)
SELECT repository_name, if(outcome = 'gone', 1710457200, e.delete_time) AS delete_time,
       if(outcome_compat = 'gone', 1710457200, e.delete_time) AS delete_time_compat
FROM entities AS e LEFT JOIN outcomes ON name_key = lower(repository_name)
