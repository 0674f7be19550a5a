, w AS (SELECT DISTINCT * FROM weather)
SELECT r.building_id, r.meter, r."timestamp", b.site_id, w.air_temperature, w.cloud_coverage,
       w.dew_temperature, w.precip_depth_1_hr, w.sea_level_pressure, w.wind_direction, w.wind_speed
FROM r LEFT JOIN buildings b ON r.building_id = b.building_id
LEFT JOIN w ON w.site_id = b.site_id AND w."timestamp" = r."timestamp"
