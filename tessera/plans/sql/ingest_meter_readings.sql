WITH d AS (
  SELECT DISTINCT building_id, meter, "timestamp",
         CASE WHEN isnan(meter_reading) THEN NULL ELSE meter_reading END AS meter_reading, received_at
  FROM meter_readings
)
SELECT * FROM d
WHERE meter BETWEEN 0 AND 3 AND "timestamp" IS NOT NULL AND received_at IS NOT NULL
  AND building_id IN (SELECT building_id FROM buildings)
  AND NOT coalesce(meter_reading < 0, false)
