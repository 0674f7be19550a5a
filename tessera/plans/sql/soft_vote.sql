, t AS (
  SELECT sample_id, "FehOne" + "FehTwo" AS total_0, "FevOne" + "FevTwo" AS total_1,
         "FedOne" + "FedTwo" AS total_2 FROM f
)
SELECT *, (CASE WHEN total_0 >= total_1 AND total_0 >= total_2 THEN 0
                WHEN total_1 >= total_2 THEN 1 ELSE 2 END)::INTEGER AS pred
FROM t
