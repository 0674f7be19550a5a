-- Shared prefix: distinct plant feature rows with the stand-in prediction.
WITH f AS (SELECT DISTINCT * FROM plant_features),
s AS (
  SELECT *, (CASE WHEN "greenMean" >= 92 THEN 0 WHEN "greenMean" >= 84 THEN 1 ELSE 2 END)::INTEGER AS pred
  FROM f
)
