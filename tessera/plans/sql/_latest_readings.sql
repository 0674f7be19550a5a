-- Shared prefix: one row per reading key, latest arrival wins, NaN read as NULL.
WITH raw AS (
  SELECT building_id, meter, "timestamp", received_at,
         CASE WHEN isnan(meter_reading) THEN NULL ELSE meter_reading END AS meter_reading
  FROM meter_readings
  WHERE building_id IS NOT NULL AND meter IS NOT NULL AND "timestamp" IS NOT NULL
),
r AS (
  SELECT building_id, meter, "timestamp", meter_reading, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY building_id, meter, "timestamp"
                                 ORDER BY received_at DESC) AS rn
    FROM raw) WHERE rn = 1
),
bound AS (
  SELECT r.*,
         CASE WHEN EXISTS (
           SELECT 1 FROM cleaning_rules c
           WHERE c.kind = 'bound' AND c.building_id = r.building_id AND c.meter = r.meter
             AND (r.meter_reading < c.lt OR r.meter_reading <= c.le
                  OR r.meter_reading = c.eq OR r.meter_reading > c.gt)
             AND (c.ts_after IS NULL OR r."timestamp" > c.ts_after)
             AND (c.ts_before IS NULL OR r."timestamp" < c.ts_before))
         THEN 1 ELSE 0 END AS bound_flag
  FROM r
),
thresholds AS (
  SELECT building_id, meter, min(min_length) AS run_threshold,
         coalesce(bool_or(after_bounds), false) AS after_bounds
  FROM cleaning_rules WHERE kind = 'run' AND min_length IS NOT NULL
  GROUP BY building_id, meter
),
zero_dates AS (
  SELECT b.building_id, s.zero_until
  FROM buildings b JOIN sites s ON b.site_id = s.site_id
  WHERE s.zero_until IS NOT NULL
),
last_zero AS (
  SELECT r.building_id, max(r."timestamp") AS last_zero
  FROM r JOIN zero_dates z ON r.building_id = z.building_id
  WHERE r.meter_reading = 0 AND r."timestamp" < z.zero_until
  GROUP BY r.building_id
)
