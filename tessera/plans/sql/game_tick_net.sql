WITH p AS (SELECT DISTINCT ON (press_id) * FROM button_presses),
s AS (SELECT game_id, arg_min(ts, ts) AS start, arg_min(game_seconds, ts) AS seconds
      FROM p WHERE kind = 'start' GROUP BY game_id),
c AS (
  SELECT p.game_id, (floor(epoch_us(p.ts - s.start) / 1000000) + 1)::INTEGER AS tick,
         CASE p.player WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE 0 END AS delta
  FROM p JOIN s ON p.game_id = s.game_id
  WHERE p.kind = 'press' AND p.ts >= s.start AND epoch_us(p.ts - s.start) < s.seconds * 1000000
),
g AS (SELECT game_id, unnest(range(1, seconds + 1))::INTEGER AS tick FROM s)
SELECT g.game_id, g.tick, coalesce(sum(c.delta), 0)::BIGINT AS net
FROM g LEFT JOIN c ON g.game_id = c.game_id AND g.tick = c.tick
GROUP BY g.game_id, g.tick
