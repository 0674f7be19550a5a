, l AS (
  UNPIVOT (SELECT sample_id, "greenMean", "redMean", "blueMean", "PDer", "PDeb", "PDvr", "PDvb",
                  "FehOne", "FevOne", "FedOne", "FeaTwo", "FehTwo", "FevTwo", "FedTwo",
                  month::DOUBLE AS month, day::DOUBLE AS day, hour::DOUBLE AS hour,
                  "min"::DOUBLE AS "min", sec::DOUBLE AS sec, entro, contr, energ, dissi, idmnc,
                  "group"::DOUBLE AS "group" FROM f)
  ON COLUMNS(* EXCLUDE (sample_id)) INTO NAME col VALUE v
)
SELECT a.col AS col_a, b.col AS col_b,
       CASE WHEN count(*) >= 2 AND var_pop(a.v) > 0 AND var_pop(b.v) > 0
            THEN covar_pop(a.v, b.v) / sqrt(var_pop(a.v) * var_pop(b.v)) END AS r
FROM l a JOIN l b ON a.sample_id = b.sample_id
GROUP BY a.col, b.col
