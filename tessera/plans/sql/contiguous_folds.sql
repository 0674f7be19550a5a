, k AS (
  SELECT building_id, meter, "timestamp",
         row_number() OVER (ORDER BY "timestamp", building_id, meter) - 1 AS pos,
         count(*) OVER () AS n
  FROM r WHERE meter_reading IS NOT NULL
), qr AS (SELECT *, n // 5 AS q, n % 5 AS rr FROM k)
SELECT building_id, meter, "timestamp",
       (CASE WHEN pos < rr * (q + 1) THEN pos // (q + 1)
             ELSE rr + (pos - rr * (q + 1)) // q END)::INTEGER AS fold
FROM qr
