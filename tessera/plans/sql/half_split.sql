, k AS (
  SELECT building_id, meter, "timestamp",
         row_number() OVER (ORDER BY "timestamp", building_id, meter) - 1 AS pos,
         count(*) OVER () AS n
  FROM r WHERE meter_reading IS NOT NULL
)
SELECT building_id, meter, "timestamp", (CASE WHEN pos < n // 2 THEN 0 ELSE 1 END)::INTEGER AS half
FROM k
