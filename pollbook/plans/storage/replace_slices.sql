-- The rankings with every slice that was polled again replaced.
WITH polled AS {{ranking_facts}}
SELECT * FROM polled
UNION ALL BY NAME
SELECT * FROM rankings ANTI JOIN polled USING (spoken_language, list_language, list_date)
