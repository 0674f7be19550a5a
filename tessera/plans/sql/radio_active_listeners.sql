WITH e AS (SELECT DISTINCT ON (event_id) * FROM radio_events),
known AS (SELECT 0::BIGINT AS station UNION SELECT station FROM e WHERE kind = 'new_station' AND station IS NOT NULL),
conn AS (
  SELECT client_id, arg_max(kind, (ts, event_id)) AS kind, max((ts, event_id)) AS pos
  FROM e WHERE kind IN ('hello', 'bye') GROUP BY client_id
),
on_air AS (
  SELECT c.client_id,
         coalesce((SELECT arg_max(m.station, (m.ts, m.event_id)) FROM e m
                   WHERE m.client_id = c.client_id AND m.kind = 'set_station'
                     AND m.station IN (SELECT station FROM known) AND (m.ts, m.event_id) > c.pos), 0) AS station
  FROM conn c WHERE c.kind = 'hello'
)
SELECT k.station, (SELECT count(*) FROM on_air o WHERE o.station = k.station)::BIGINT AS listeners
FROM known k
