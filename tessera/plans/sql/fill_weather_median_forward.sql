WITH w AS (SELECT DISTINCT *, month("timestamp") AS mo, day("timestamp") AS dd FROM weather),
g AS (
  SELECT site_id, mo, dd, median(sea_level_pressure) AS s, median(precip_depth_1_hr) AS p
  FROM w GROUP BY site_id, mo, dd
),
f AS (
  SELECT site_id, mo, dd,
         last(s IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY mo, dd
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
         last(p IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY mo, dd
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM g
)
SELECT w.site_id, w."timestamp", coalesce(w.sea_level_pressure, f.s) AS sea_level_pressure,
       coalesce(w.precip_depth_1_hr, f.p) AS precip_depth_1_hr
FROM w JOIN f USING (site_id, mo, dd)
