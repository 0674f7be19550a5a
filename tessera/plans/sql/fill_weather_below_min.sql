WITH w AS (SELECT DISTINCT * FROM weather),
m AS (
  SELECT min(air_temperature) - 1 AS a, min(cloud_coverage) - 1 AS c, min(dew_temperature) - 1 AS d,
         min(precip_depth_1_hr) - 1 AS p, min(sea_level_pressure) - 1 AS s,
         min(wind_direction) - 1 AS wd, min(wind_speed) - 1 AS ws
  FROM w WHERE year("timestamp") = 2025
)
SELECT site_id, "timestamp", coalesce(air_temperature, a) AS air_temperature,
       coalesce(cloud_coverage, c) AS cloud_coverage, coalesce(dew_temperature, d) AS dew_temperature,
       coalesce(precip_depth_1_hr, p) AS precip_depth_1_hr,
       coalesce(sea_level_pressure, s) AS sea_level_pressure,
       coalesce(wind_direction, wd) AS wind_direction, coalesce(wind_speed, ws) AS wind_speed
FROM w, m
