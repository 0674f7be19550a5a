, zf AS (
  SELECT b.*, CASE WHEN b.meter = 0 AND b."timestamp" <= lz.last_zero THEN 1 ELSE 0 END AS zero_flag,
         coalesce(t.after_bounds, false) AND b.bound_flag = 1 AS removed,
         t.run_threshold
  FROM bound b
  LEFT JOIN last_zero lz ON b.building_id = lz.building_id
  LEFT JOIN thresholds t ON b.building_id = t.building_id AND b.meter = t.meter
), s AS (
  SELECT *, CASE WHEN meter_reading IS NULL
                   OR lag(meter_reading) OVER w IS NULL
                   OR meter_reading <> lag(meter_reading) OVER w THEN 1 ELSE 0 END AS st
  FROM zf WHERE NOT removed
  WINDOW w AS (PARTITION BY building_id, meter ORDER BY "timestamp")
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY building_id, meter ORDER BY "timestamp"
                          ROWS UNBOUNDED PRECEDING) AS run_id
  FROM s
), l AS (
  SELECT *, count(*) OVER (PARTITION BY building_id, meter, run_id) AS run_length FROM g
), flags AS (
  SELECT building_id, meter, "timestamp", meter_reading, zero_flag, bound_flag,
         CASE WHEN meter_reading IS NOT NULL AND run_length > run_threshold THEN 1 ELSE 0 END AS run_flag
  FROM l
  UNION ALL
  SELECT building_id, meter, "timestamp", meter_reading, zero_flag, bound_flag, 0 AS run_flag
  FROM zf WHERE removed
)
