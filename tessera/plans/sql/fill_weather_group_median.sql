WITH w AS (SELECT DISTINCT *, month("timestamp") AS mo, day("timestamp") AS dd FROM weather),
g AS (
  SELECT site_id, mo, dd, median(sea_level_pressure) AS s, median(precip_depth_1_hr) AS p,
         median(dew_temperature) AS d
  FROM w GROUP BY site_id, mo, dd
)
SELECT w.site_id, w."timestamp", coalesce(w.sea_level_pressure, g.s) AS sea_level_pressure,
       coalesce(w.precip_depth_1_hr, g.p) AS precip_depth_1_hr,
       coalesce(w.dew_temperature, g.d) AS dew_temperature
FROM w JOIN g USING (site_id, mo, dd)
