-- The newest details and readme of each repository for which both are usable.
WITH latest AS {{latest_answers}},
details AS (SELECT * FROM latest JOIN {{extract_details}} USING (capture_id)),
readmes AS (SELECT * FROM latest JOIN {{decode_documents}} USING (capture_id))
SELECT name_key, fork_num, star_num, license, last_updated, created_at, about, about_link, readme
FROM details JOIN readmes USING (name_key)
