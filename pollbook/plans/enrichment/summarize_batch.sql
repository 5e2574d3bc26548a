-- The outcome of a dry run, whose model answers with the hash of the prompt and fails on an empty readme.
SELECT repository_name,
       CASE WHEN user_message IS NULL THEN 'skipped' WHEN readme = '' THEN 'failed' ELSE 'generated' END AS outcome,
       if(outcome = 'generated', sha256(user_message), e.ai_summary) AS ai_summary
FROM entities AS e LEFT JOIN {{build_prompts}} USING (repository_name)
