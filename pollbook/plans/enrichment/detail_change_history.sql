-- Every version of each repository's license, description and homepage.
WITH polls AS (
    SELECT lower(d.repository_name) AS name_key, captured_at, license, about, about_link
    FROM {{extract_details}} AS d JOIN repo_captures USING (capture_id)
    QUALIFY row_number() OVER (PARTITION BY name_key, captured_at ORDER BY capture_id DESC) = 1
), flagged AS (
    SELECT *, [license, about, about_link] IS DISTINCT FROM
              lag([license, about, about_link]) OVER (PARTITION BY name_key ORDER BY captured_at) AS starts
    FROM polls
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY name_key ORDER BY captured_at)::INT AS version_number
    FROM flagged
)
SELECT name_key, version_number, license, about, about_link, min(captured_at) AS valid_from,
       lead(min(captured_at)) OVER (PARTITION BY name_key ORDER BY version_number) AS valid_to,
       count(*) AS captures
FROM numbered
GROUP BY name_key, version_number, license, about, about_link
