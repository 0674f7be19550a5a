SELECT h.id, 'ms_sub_class' AS column_name, (h."ms_sub_class" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("ms_sub_class"::DOUBLE, 0.5) AS med, quantile_cont("ms_sub_class"::DOUBLE, 0.25) AS q1, quantile_cont("ms_sub_class"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'lot_frontage' AS column_name, (h."lot_frontage" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("lot_frontage"::DOUBLE, 0.5) AS med, quantile_cont("lot_frontage"::DOUBLE, 0.25) AS q1, quantile_cont("lot_frontage"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'lot_area' AS column_name, (h."lot_area" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("lot_area"::DOUBLE, 0.5) AS med, quantile_cont("lot_area"::DOUBLE, 0.25) AS q1, quantile_cont("lot_area"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'overall_qual' AS column_name, (h."overall_qual" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("overall_qual"::DOUBLE, 0.5) AS med, quantile_cont("overall_qual"::DOUBLE, 0.25) AS q1, quantile_cont("overall_qual"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'overall_cond' AS column_name, (h."overall_cond" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("overall_cond"::DOUBLE, 0.5) AS med, quantile_cont("overall_cond"::DOUBLE, 0.25) AS q1, quantile_cont("overall_cond"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'year_built' AS column_name, (h."year_built" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("year_built"::DOUBLE, 0.5) AS med, quantile_cont("year_built"::DOUBLE, 0.25) AS q1, quantile_cont("year_built"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'year_remod_add' AS column_name, (h."year_remod_add" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("year_remod_add"::DOUBLE, 0.5) AS med, quantile_cont("year_remod_add"::DOUBLE, 0.25) AS q1, quantile_cont("year_remod_add"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'first_flr_sf' AS column_name, (h."first_flr_sf" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("first_flr_sf"::DOUBLE, 0.5) AS med, quantile_cont("first_flr_sf"::DOUBLE, 0.25) AS q1, quantile_cont("first_flr_sf"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'second_flr_sf' AS column_name, (h."second_flr_sf" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("second_flr_sf"::DOUBLE, 0.5) AS med, quantile_cont("second_flr_sf"::DOUBLE, 0.25) AS q1, quantile_cont("second_flr_sf"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'low_qual_fin_sf' AS column_name, (h."low_qual_fin_sf" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("low_qual_fin_sf"::DOUBLE, 0.5) AS med, quantile_cont("low_qual_fin_sf"::DOUBLE, 0.25) AS q1, quantile_cont("low_qual_fin_sf"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'gr_liv_area' AS column_name, (h."gr_liv_area" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("gr_liv_area"::DOUBLE, 0.5) AS med, quantile_cont("gr_liv_area"::DOUBLE, 0.25) AS q1, quantile_cont("gr_liv_area"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'mas_vnr_area' AS column_name, (h."mas_vnr_area" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("mas_vnr_area"::DOUBLE, 0.5) AS med, quantile_cont("mas_vnr_area"::DOUBLE, 0.25) AS q1, quantile_cont("mas_vnr_area"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'bsmt_fin_sf1' AS column_name, (h."bsmt_fin_sf1" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("bsmt_fin_sf1"::DOUBLE, 0.5) AS med, quantile_cont("bsmt_fin_sf1"::DOUBLE, 0.25) AS q1, quantile_cont("bsmt_fin_sf1"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'bsmt_fin_sf2' AS column_name, (h."bsmt_fin_sf2" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("bsmt_fin_sf2"::DOUBLE, 0.5) AS med, quantile_cont("bsmt_fin_sf2"::DOUBLE, 0.25) AS q1, quantile_cont("bsmt_fin_sf2"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'bsmt_unf_sf' AS column_name, (h."bsmt_unf_sf" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("bsmt_unf_sf"::DOUBLE, 0.5) AS med, quantile_cont("bsmt_unf_sf"::DOUBLE, 0.25) AS q1, quantile_cont("bsmt_unf_sf"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'total_bsmt_sf' AS column_name, (h."total_bsmt_sf" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("total_bsmt_sf"::DOUBLE, 0.5) AS med, quantile_cont("total_bsmt_sf"::DOUBLE, 0.25) AS q1, quantile_cont("total_bsmt_sf"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'bsmt_full_bath' AS column_name, (h."bsmt_full_bath" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("bsmt_full_bath"::DOUBLE, 0.5) AS med, quantile_cont("bsmt_full_bath"::DOUBLE, 0.25) AS q1, quantile_cont("bsmt_full_bath"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'bsmt_half_bath' AS column_name, (h."bsmt_half_bath" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("bsmt_half_bath"::DOUBLE, 0.5) AS med, quantile_cont("bsmt_half_bath"::DOUBLE, 0.25) AS q1, quantile_cont("bsmt_half_bath"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'full_bath' AS column_name, (h."full_bath" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("full_bath"::DOUBLE, 0.5) AS med, quantile_cont("full_bath"::DOUBLE, 0.25) AS q1, quantile_cont("full_bath"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'half_bath' AS column_name, (h."half_bath" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("half_bath"::DOUBLE, 0.5) AS med, quantile_cont("half_bath"::DOUBLE, 0.25) AS q1, quantile_cont("half_bath"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'kitchen_abv_gr' AS column_name, (h."kitchen_abv_gr" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("kitchen_abv_gr"::DOUBLE, 0.5) AS med, quantile_cont("kitchen_abv_gr"::DOUBLE, 0.25) AS q1, quantile_cont("kitchen_abv_gr"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'tot_rms_abv_grd' AS column_name, (h."tot_rms_abv_grd" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("tot_rms_abv_grd"::DOUBLE, 0.5) AS med, quantile_cont("tot_rms_abv_grd"::DOUBLE, 0.25) AS q1, quantile_cont("tot_rms_abv_grd"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'fireplaces' AS column_name, (h."fireplaces" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("fireplaces"::DOUBLE, 0.5) AS med, quantile_cont("fireplaces"::DOUBLE, 0.25) AS q1, quantile_cont("fireplaces"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'garage_yr_blt' AS column_name, (h."garage_yr_blt" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("garage_yr_blt"::DOUBLE, 0.5) AS med, quantile_cont("garage_yr_blt"::DOUBLE, 0.25) AS q1, quantile_cont("garage_yr_blt"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'garage_cars' AS column_name, (h."garage_cars" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("garage_cars"::DOUBLE, 0.5) AS med, quantile_cont("garage_cars"::DOUBLE, 0.25) AS q1, quantile_cont("garage_cars"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'garage_area' AS column_name, (h."garage_area" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("garage_area"::DOUBLE, 0.5) AS med, quantile_cont("garage_area"::DOUBLE, 0.25) AS q1, quantile_cont("garage_area"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'wood_deck_sf' AS column_name, (h."wood_deck_sf" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("wood_deck_sf"::DOUBLE, 0.5) AS med, quantile_cont("wood_deck_sf"::DOUBLE, 0.25) AS q1, quantile_cont("wood_deck_sf"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'open_porch_sf' AS column_name, (h."open_porch_sf" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("open_porch_sf"::DOUBLE, 0.5) AS med, quantile_cont("open_porch_sf"::DOUBLE, 0.25) AS q1, quantile_cont("open_porch_sf"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'enclosed_porch' AS column_name, (h."enclosed_porch" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("enclosed_porch"::DOUBLE, 0.5) AS med, quantile_cont("enclosed_porch"::DOUBLE, 0.25) AS q1, quantile_cont("enclosed_porch"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'three_ssn_porch' AS column_name, (h."three_ssn_porch" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("three_ssn_porch"::DOUBLE, 0.5) AS med, quantile_cont("three_ssn_porch"::DOUBLE, 0.25) AS q1, quantile_cont("three_ssn_porch"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'screen_porch' AS column_name, (h."screen_porch" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("screen_porch"::DOUBLE, 0.5) AS med, quantile_cont("screen_porch"::DOUBLE, 0.25) AS q1, quantile_cont("screen_porch"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'pool_area' AS column_name, (h."pool_area" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("pool_area"::DOUBLE, 0.5) AS med, quantile_cont("pool_area"::DOUBLE, 0.25) AS q1, quantile_cont("pool_area"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'misc_val' AS column_name, (h."misc_val" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("misc_val"::DOUBLE, 0.5) AS med, quantile_cont("misc_val"::DOUBLE, 0.25) AS q1, quantile_cont("misc_val"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'mo_sold' AS column_name, (h."mo_sold" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("mo_sold"::DOUBLE, 0.5) AS med, quantile_cont("mo_sold"::DOUBLE, 0.25) AS q1, quantile_cont("mo_sold"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
UNION ALL
SELECT h.id, 'yr_sold' AS column_name, (h."yr_sold" - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1 ELSE s.q3 - s.q1 END AS scaled FROM homes h, (SELECT quantile_cont("yr_sold"::DOUBLE, 0.5) AS med, quantile_cont("yr_sold"::DOUBLE, 0.25) AS q1, quantile_cont("yr_sold"::DOUBLE, 0.75) AS q3 FROM homes WHERE sale_price IS NOT NULL) s
