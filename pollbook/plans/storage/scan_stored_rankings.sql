-- The top ten of every list during one week.
SELECT spoken_language, list_language, list_date, sort_index, repository_name
FROM rankings
WHERE list_date BETWEEN '2024-02-26' AND '2024-03-03' AND sort_index <= 10
