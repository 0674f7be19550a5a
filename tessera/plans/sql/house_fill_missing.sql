SELECT id, alley, utilities, mas_vnr_type, bsmt_qual, bsmt_cond, bsmt_exposure, bsmt_fin_type1,
       bsmt_fin_type2, electrical, fireplace_qu, garage_type, garage_finish, garage_qual, garage_cond,
       pool_qc, fence, misc_feature, ms_zoning, exterior1st, exterior2nd, kitchen_qual, sale_type,
       functional, mas_vnr_area, bsmt_fin_sf1, bsmt_fin_sf2, bsmt_unf_sf, total_bsmt_sf,
       bsmt_full_bath, bsmt_half_bath, garage_yr_blt, garage_cars, garage_area, lot_frontage
FROM filled
