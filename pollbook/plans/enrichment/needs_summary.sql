-- The refreshed repositories without a summary.
SELECT name_key,
       CASE WHEN e.repository_name IS NULL THEN 'not_stored' WHEN ai_summary IS NULL THEN 'null_summary'
            ELSE 'empty_summary' END AS reason,
       fetched.about, e.about AS stored_about, fetched.readme IS DISTINCT FROM e.readme AS readme_changed
FROM {{attach_documents}} AS fetched LEFT JOIN entities AS e ON name_key = lower(e.repository_name)
WHERE coalesce(ai_summary, '') = ''
