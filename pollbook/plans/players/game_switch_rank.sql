-- Weighted PageRank over the switches, after 20 iterations.
WITH RECURSIVE edges AS MATERIALIZED {{game_switches}},
nodes AS MATERIALIZED (
    SELECT appid, sum(weight_in)::BIGINT AS switches_in, sum(weight_out)::BIGINT AS switches_out,
           count(*) OVER () AS size
    FROM (SELECT target AS appid, weight AS weight_in, 0 AS weight_out FROM edges
          UNION ALL SELECT source, 0, weight FROM edges)
    GROUP BY appid
), scores AS (
    SELECT 0 AS step, appid, 1 / size AS score FROM nodes
    UNION ALL (
        WITH previous AS (
            SELECT *, coalesce(sum(score) FILTER (switches_out = 0) OVER (), 0) AS stranded
            FROM scores JOIN nodes USING (appid)
        ), received AS (
            SELECT target AS appid, sum(score * weight / switches_out) AS flow
            FROM edges JOIN previous ON source = appid GROUP BY target
        )
        SELECT step + 1, appid, 0.15 / size + 0.85 * (coalesce(flow, 0) + stranded / size)
        FROM previous LEFT JOIN received USING (appid)
        WHERE step < 20
    )
)
SELECT appid, score, switches_in, switches_out FROM scores JOIN nodes USING (appid) WHERE step = 20
