, c AS (SELECT "group" AS x FROM s UNION SELECT pred FROM s),
m AS (
  SELECT a.x AS label, b.x AS pred,
         (SELECT count(*) FROM s WHERE s."group" = a.x AND s.pred = b.x) AS n
  FROM c a, c b
)
SELECT (label * 2)::INTEGER AS label_name, (pred * 2)::INTEGER AS pred_name,
       CASE WHEN sum(n) OVER (PARTITION BY label) > 0
            THEN n / sum(n) OVER (PARTITION BY label) END AS rate
FROM m
