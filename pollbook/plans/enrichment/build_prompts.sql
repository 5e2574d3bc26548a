-- The chat request for each repository that has a readme and no summary.
SELECT repository_name, '根据描述和 README 为该项目生成简洁的 100-200 字中文摘要。' AS system_message,
       concat_ws(chr(10), '', '仓库名：' || repository_name, '描述: ' || coalesce(about, ''), '', '----',
                 '<README>', left(readme, 2000), '</README>') AS user_message,
       to_json({model: 'summary-small', messages: [{role: 'system', content: system_message},
                                                   {role: 'user', content: user_message}]})::VARCHAR AS request_json
FROM entities
WHERE readme IS NOT NULL AND coalesce(ai_summary, '') = ''
