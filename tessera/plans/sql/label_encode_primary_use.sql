WITH v AS (
  SELECT primary_use, (row_number() OVER (ORDER BY primary_use COLLATE "C") - 1)::INTEGER AS primary_use_code
  FROM (SELECT DISTINCT primary_use FROM buildings WHERE primary_use IS NOT NULL)
)
SELECT b.building_id, b.primary_use, v.primary_use_code
FROM buildings b LEFT JOIN v ON b.primary_use = v.primary_use
