-- The rankings with the identity of each repository and the week of each day.
SELECT *, lower(repository_name) AS name_key, date_trunc('week', list_date)::DATE AS week_start FROM rankings
