-- Each game's ten closest games by shared players.
WITH played AS (
    SELECT *, count(*) OVER (PARTITION BY appid) AS players
    FROM (SELECT DISTINCT owner_id, appid FROM {{overwrite_snapshot}}
          WHERE appid IS NOT NULL AND playtime_forever > 0)
), pairs AS (
    SELECT a.appid, b.appid AS other_appid, count(*) AS shared_owners,
           count(*) / (a.players + b.players - count(*)) AS similarity
    FROM played AS a JOIN played AS b ON a.owner_id = b.owner_id AND a.appid <> b.appid
    GROUP BY a.appid, b.appid, a.players, b.players
    HAVING count(*) >= 2
)
SELECT appid,
       row_number() OVER (PARTITION BY appid ORDER BY similarity DESC, shared_owners DESC, other_appid)::INT
           AS place,
       other_appid, shared_owners, similarity
FROM pairs
QUALIFY place <= 10
