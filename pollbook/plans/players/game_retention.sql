-- The share of each weekly cohort that plays a game again.
WITH active AS (
    SELECT DISTINCT appid, owner_id, week_start, min(week_start) OVER (PARTITION BY appid, owner_id) AS cohort_week
    FROM {{plays}}
), cohorts AS (
    SELECT appid, cohort_week, count(DISTINCT owner_id) AS cohort_size FROM active GROUP BY ALL
), grid AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(week_start) FROM active) - cohort_week) // 7))::INT
                  AS weeks_later
    FROM cohorts
)
SELECT appid, cohort_week, weeks_later, cohort_size, count(owner_id) AS retained,
       count(owner_id) / cohort_size AS retention
FROM (SELECT *, cohort_week + 7 * weeks_later AS week_start FROM grid)
LEFT JOIN active USING (appid, cohort_week, week_start)
GROUP BY appid, cohort_week, weeks_later, cohort_size
