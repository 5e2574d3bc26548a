-- Every player's standing in each game.
SELECT appid, owner_id, playtime AS total_minutes,
       rank() OVER (PARTITION BY appid ORDER BY playtime DESC) AS place,
       count(*) OVER (PARTITION BY appid) AS players,
       (rank() OVER (PARTITION BY appid ORDER BY playtime) - 1) / players AS share_below,
       playtime / sum(playtime) OVER (PARTITION BY appid) AS share_of_minutes
FROM {{ledger_totals}}
WHERE appid IS NOT NULL AND playtime > 0
