, pairs AS (
  UNPIVOT (SELECT filled.* EXCLUDE (ms_sub_class), ms_sub_class::VARCHAR AS ms_sub_class
           FROM filled)
  ON ms_zoning, exterior1st, exterior2nd, kitchen_qual, sale_type, functional, street, alley,
     utilities, mas_vnr_type, bsmt_qual, bsmt_cond, bsmt_exposure, bsmt_fin_type1, bsmt_fin_type2,
     electrical, fireplace_qu, garage_type, garage_finish, garage_qual, garage_cond, pool_qc, fence,
     misc_feature, sale_condition, ms_sub_class
  INTO NAME column_name VALUE value
)
SELECT column_name || '_' || value AS indicator_name, count(*)::BIGINT AS ones
FROM pairs WHERE value IS NOT NULL GROUP BY column_name, value
