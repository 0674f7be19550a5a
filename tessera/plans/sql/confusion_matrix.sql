, c AS (SELECT "group" AS x FROM s UNION SELECT pred FROM s)
SELECT a.x::INTEGER AS label, b.x::INTEGER AS pred,
       (SELECT count(*) FROM s WHERE s."group" = a.x AND s.pred = b.x)::BIGINT AS n
FROM c a, c b
