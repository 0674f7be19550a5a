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
SELECT building_id, meter, min("timestamp") AS run_start, max("timestamp") AS run_end,
       count(*)::BIGINT AS run_length, min(meter_reading) AS value
FROM g WHERE meter_reading IS NOT NULL
GROUP BY building_id, meter, run_id HAVING count(*) >= 2
