, s AS (
  SELECT *, CASE WHEN meter_reading IS NULL
                   OR lag(meter_reading) OVER w IS NULL
                   OR meter_reading <> lag(meter_reading) OVER w THEN 1 ELSE 0 END AS st
  FROM r WINDOW w AS (PARTITION BY building_id, meter ORDER BY "timestamp")
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY building_id, meter ORDER BY "timestamp"
                          ROWS UNBOUNDED PRECEDING) AS run_id
  FROM s
)
SELECT g.building_id, g.meter, min(g."timestamp") AS run_start, max(g."timestamp") AS run_end,
       count(*)::BIGINT AS run_length, min(g.meter_reading) AS value
FROM g JOIN thresholds t ON g.building_id = t.building_id AND g.meter = t.meter
WHERE g.meter_reading IS NOT NULL
GROUP BY g.building_id, g.meter, g.run_id, t.run_threshold
HAVING count(*) > t.run_threshold
