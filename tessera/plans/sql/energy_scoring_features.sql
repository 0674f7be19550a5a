WITH v AS (
  SELECT primary_use, (row_number() OVER (ORDER BY primary_use COLLATE "C") - 1)::INTEGER AS code
  FROM (SELECT DISTINCT primary_use FROM buildings WHERE primary_use IS NOT NULL)
), w AS (SELECT DISTINCT * FROM weather)
SELECT q.row_id, q.building_id, q.meter, b.site_id, v.code AS primary_use_code,
       ln(1 + b.square_feet) AS square_feet_log, w.air_temperature, w.dew_temperature,
       w.precip_depth_1_hr, hour(q."timestamp")::INTEGER AS hour, day(q."timestamp")::INTEGER AS day,
       (isodow(q."timestamp") - 1)::INTEGER AS weekday, month(q."timestamp")::INTEGER AS month,
       CASE WHEN CAST(q."timestamp" AS DATE) IN (SELECT holiday_date FROM holidays WHERE country = 'US')
            THEN 1 ELSE 0 END AS is_holiday
FROM forecast_requests q
LEFT JOIN buildings b ON q.building_id = b.building_id
LEFT JOIN v ON b.primary_use = v.primary_use
LEFT JOIN w ON w.site_id = b.site_id AND w."timestamp" = q."timestamp"
