WITH e AS (SELECT DISTINCT ON (event_id) * FROM radio_events),
known AS (SELECT 0::BIGINT AS station UNION SELECT station FROM e WHERE kind = 'new_station' AND station IS NOT NULL),
marks AS (
  SELECT client_id, kind, station, ts, event_id,
         last_value(CASE WHEN kind <> 'set_station' THEN kind END IGNORE NULLS)
           OVER (PARTITION BY client_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS link
  FROM e WHERE kind IN ('hello', 'bye') OR (kind = 'set_station' AND station IN (SELECT station FROM known))
),
stretches AS (
  SELECT client_id, CASE kind WHEN 'hello' THEN 0 WHEN 'set_station' THEN station END AS station, ts AS start,
         coalesce(lead(ts) OVER (PARTITION BY client_id ORDER BY ts, event_id), (SELECT max(ts) FROM e)) AS stop
  FROM marks WHERE kind = 'bye' OR link = 'hello'
),
pieces AS (
  SELECT client_id, station, hour_start, greatest(start, hour_start) AS start,
         least(stop, hour_start + INTERVAL 1 HOUR) AS stop
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', start), stop, INTERVAL 1 HOUR)) AS hour_start
        FROM stretches WHERE station IS NOT NULL AND start < stop)
  WHERE hour_start < stop
),
levels AS (
  SELECT a.station, a.hour_start, a.start, count(*) AS listeners
  FROM (SELECT DISTINCT station, hour_start, start FROM pieces) a
  JOIN pieces b ON a.station = b.station AND a.hour_start = b.hour_start AND b.start <= a.start AND a.start < b.stop
  GROUP BY ALL
)
SELECT p.station, p.hour_start, count(DISTINCT client_id)::BIGINT AS clients,
       sum(epoch_us(stop) - epoch_us(p.start)) / 1e6 AS listening_seconds, any_value(peak)::BIGINT AS peak_listeners
FROM pieces p JOIN (SELECT station, hour_start, max(listeners) AS peak FROM levels GROUP BY ALL) m
  ON p.station = m.station AND p.hour_start = m.hour_start
GROUP BY p.station, p.hour_start
