-- The runs of days on which a list was not stored.
WITH expected AS (
    SELECT spoken_language, list_language, (SELECT max(list_date) FROM rankings) AS last_day,
           unnest(generate_series(min(list_date), (SELECT max(list_date) FROM rankings), INTERVAL 1 DAY))::DATE
               AS list_date
    FROM rankings GROUP BY spoken_language, list_language
), missing AS (
    SELECT *, list_date - row_number() OVER (PARTITION BY spoken_language, list_language ORDER BY list_date)::INT
                  AS island
    FROM expected ANTI JOIN rankings USING (spoken_language, list_language, list_date)
)
SELECT spoken_language, list_language, min(list_date) AS gap_start, max(list_date) AS gap_end,
       count(*)::INT AS missing_days, bool_or(list_date = last_day) AS still_open
FROM missing
GROUP BY spoken_language, list_language, island
