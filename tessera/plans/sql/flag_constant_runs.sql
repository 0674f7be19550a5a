, s AS (
  SELECT *, CASE WHEN meter_reading IS NULL
                   OR lag(meter_reading) OVER w IS NULL
                   OR meter_reading <> lag(meter_reading) OVER w THEN 1 ELSE 0 END AS st
  FROM r WINDOW w AS (PARTITION BY building_id, meter ORDER BY "timestamp")
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY building_id, meter ORDER BY "timestamp"
                          ROWS UNBOUNDED PRECEDING) AS run_id
  FROM s
), l AS (
  SELECT *, count(*) OVER (PARTITION BY building_id, meter, run_id) AS run_length FROM g
)
SELECT l.building_id, l.meter, l."timestamp",
       CASE WHEN l.meter_reading IS NOT NULL AND l.run_length > t.run_threshold
            THEN 1 ELSE 0 END AS run_flag
FROM l LEFT JOIN thresholds t ON l.building_id = t.building_id AND l.meter = t.meter
