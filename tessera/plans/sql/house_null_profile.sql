SELECT * FROM (
SELECT 'id' AS column_name, (count(*) - count("id"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'ms_sub_class' AS column_name, (count(*) - count("ms_sub_class"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'ms_zoning' AS column_name, (count(*) - count("ms_zoning"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'exterior1st' AS column_name, (count(*) - count("exterior1st"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'exterior2nd' AS column_name, (count(*) - count("exterior2nd"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'kitchen_qual' AS column_name, (count(*) - count("kitchen_qual"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'sale_type' AS column_name, (count(*) - count("sale_type"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'functional' AS column_name, (count(*) - count("functional"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'lot_frontage' AS column_name, (count(*) - count("lot_frontage"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'lot_area' AS column_name, (count(*) - count("lot_area"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'street' AS column_name, (count(*) - count("street"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'alley' AS column_name, (count(*) - count("alley"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'utilities' AS column_name, (count(*) - count("utilities"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'mas_vnr_type' AS column_name, (count(*) - count("mas_vnr_type"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'bsmt_qual' AS column_name, (count(*) - count("bsmt_qual"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'bsmt_cond' AS column_name, (count(*) - count("bsmt_cond"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'bsmt_exposure' AS column_name, (count(*) - count("bsmt_exposure"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'bsmt_fin_type1' AS column_name, (count(*) - count("bsmt_fin_type1"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'bsmt_fin_type2' AS column_name, (count(*) - count("bsmt_fin_type2"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'electrical' AS column_name, (count(*) - count("electrical"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'fireplace_qu' AS column_name, (count(*) - count("fireplace_qu"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'garage_type' AS column_name, (count(*) - count("garage_type"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'garage_finish' AS column_name, (count(*) - count("garage_finish"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'garage_qual' AS column_name, (count(*) - count("garage_qual"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'garage_cond' AS column_name, (count(*) - count("garage_cond"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'pool_qc' AS column_name, (count(*) - count("pool_qc"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'fence' AS column_name, (count(*) - count("fence"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'misc_feature' AS column_name, (count(*) - count("misc_feature"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'overall_qual' AS column_name, (count(*) - count("overall_qual"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'overall_cond' AS column_name, (count(*) - count("overall_cond"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'year_built' AS column_name, (count(*) - count("year_built"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'year_remod_add' AS column_name, (count(*) - count("year_remod_add"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'first_flr_sf' AS column_name, (count(*) - count("first_flr_sf"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'second_flr_sf' AS column_name, (count(*) - count("second_flr_sf"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'low_qual_fin_sf' AS column_name, (count(*) - count("low_qual_fin_sf"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'gr_liv_area' AS column_name, (count(*) - count("gr_liv_area"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'mas_vnr_area' AS column_name, (count(*) - count("mas_vnr_area"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'bsmt_fin_sf1' AS column_name, (count(*) - count("bsmt_fin_sf1"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'bsmt_fin_sf2' AS column_name, (count(*) - count("bsmt_fin_sf2"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'bsmt_unf_sf' AS column_name, (count(*) - count("bsmt_unf_sf"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'total_bsmt_sf' AS column_name, (count(*) - count("total_bsmt_sf"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'bsmt_full_bath' AS column_name, (count(*) - count("bsmt_full_bath"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'bsmt_half_bath' AS column_name, (count(*) - count("bsmt_half_bath"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'full_bath' AS column_name, (count(*) - count("full_bath"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'half_bath' AS column_name, (count(*) - count("half_bath"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'kitchen_abv_gr' AS column_name, (count(*) - count("kitchen_abv_gr"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'tot_rms_abv_grd' AS column_name, (count(*) - count("tot_rms_abv_grd"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'fireplaces' AS column_name, (count(*) - count("fireplaces"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'garage_yr_blt' AS column_name, (count(*) - count("garage_yr_blt"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'garage_cars' AS column_name, (count(*) - count("garage_cars"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'garage_area' AS column_name, (count(*) - count("garage_area"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'wood_deck_sf' AS column_name, (count(*) - count("wood_deck_sf"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'open_porch_sf' AS column_name, (count(*) - count("open_porch_sf"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'enclosed_porch' AS column_name, (count(*) - count("enclosed_porch"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'three_ssn_porch' AS column_name, (count(*) - count("three_ssn_porch"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'screen_porch' AS column_name, (count(*) - count("screen_porch"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'pool_area' AS column_name, (count(*) - count("pool_area"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'misc_val' AS column_name, (count(*) - count("misc_val"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'mo_sold' AS column_name, (count(*) - count("mo_sold"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'yr_sold' AS column_name, (count(*) - count("yr_sold"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'sale_condition' AS column_name, (count(*) - count("sale_condition"))::BIGINT AS nulls FROM homes
UNION ALL
SELECT 'sale_price' AS column_name, (count(*) - count("sale_price"))::BIGINT AS nulls FROM homes
) WHERE nulls > 0
