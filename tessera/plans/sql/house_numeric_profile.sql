SELECT 'id' AS column_name, count(*)::BIGINT AS rows, min("id")::DOUBLE AS min_value, max("id")::DOUBLE AS max_value, count(*) > count("id") AS has_missing, coalesce(bool_and("id" = floor("id")), true) AS is_integral FROM homes
UNION ALL
SELECT 'ms_sub_class' AS column_name, count(*)::BIGINT AS rows, min("ms_sub_class")::DOUBLE AS min_value, max("ms_sub_class")::DOUBLE AS max_value, count(*) > count("ms_sub_class") AS has_missing, coalesce(bool_and("ms_sub_class" = floor("ms_sub_class")), true) AS is_integral FROM homes
UNION ALL
SELECT 'lot_frontage' AS column_name, count(*)::BIGINT AS rows, min("lot_frontage")::DOUBLE AS min_value, max("lot_frontage")::DOUBLE AS max_value, count(*) > count("lot_frontage") AS has_missing, coalesce(bool_and("lot_frontage" = floor("lot_frontage")), true) AS is_integral FROM homes
UNION ALL
SELECT 'lot_area' AS column_name, count(*)::BIGINT AS rows, min("lot_area")::DOUBLE AS min_value, max("lot_area")::DOUBLE AS max_value, count(*) > count("lot_area") AS has_missing, coalesce(bool_and("lot_area" = floor("lot_area")), true) AS is_integral FROM homes
UNION ALL
SELECT 'overall_qual' AS column_name, count(*)::BIGINT AS rows, min("overall_qual")::DOUBLE AS min_value, max("overall_qual")::DOUBLE AS max_value, count(*) > count("overall_qual") AS has_missing, coalesce(bool_and("overall_qual" = floor("overall_qual")), true) AS is_integral FROM homes
UNION ALL
SELECT 'overall_cond' AS column_name, count(*)::BIGINT AS rows, min("overall_cond")::DOUBLE AS min_value, max("overall_cond")::DOUBLE AS max_value, count(*) > count("overall_cond") AS has_missing, coalesce(bool_and("overall_cond" = floor("overall_cond")), true) AS is_integral FROM homes
UNION ALL
SELECT 'year_built' AS column_name, count(*)::BIGINT AS rows, min("year_built")::DOUBLE AS min_value, max("year_built")::DOUBLE AS max_value, count(*) > count("year_built") AS has_missing, coalesce(bool_and("year_built" = floor("year_built")), true) AS is_integral FROM homes
UNION ALL
SELECT 'year_remod_add' AS column_name, count(*)::BIGINT AS rows, min("year_remod_add")::DOUBLE AS min_value, max("year_remod_add")::DOUBLE AS max_value, count(*) > count("year_remod_add") AS has_missing, coalesce(bool_and("year_remod_add" = floor("year_remod_add")), true) AS is_integral FROM homes
UNION ALL
SELECT 'first_flr_sf' AS column_name, count(*)::BIGINT AS rows, min("first_flr_sf")::DOUBLE AS min_value, max("first_flr_sf")::DOUBLE AS max_value, count(*) > count("first_flr_sf") AS has_missing, coalesce(bool_and("first_flr_sf" = floor("first_flr_sf")), true) AS is_integral FROM homes
UNION ALL
SELECT 'second_flr_sf' AS column_name, count(*)::BIGINT AS rows, min("second_flr_sf")::DOUBLE AS min_value, max("second_flr_sf")::DOUBLE AS max_value, count(*) > count("second_flr_sf") AS has_missing, coalesce(bool_and("second_flr_sf" = floor("second_flr_sf")), true) AS is_integral FROM homes
UNION ALL
SELECT 'low_qual_fin_sf' AS column_name, count(*)::BIGINT AS rows, min("low_qual_fin_sf")::DOUBLE AS min_value, max("low_qual_fin_sf")::DOUBLE AS max_value, count(*) > count("low_qual_fin_sf") AS has_missing, coalesce(bool_and("low_qual_fin_sf" = floor("low_qual_fin_sf")), true) AS is_integral FROM homes
UNION ALL
SELECT 'gr_liv_area' AS column_name, count(*)::BIGINT AS rows, min("gr_liv_area")::DOUBLE AS min_value, max("gr_liv_area")::DOUBLE AS max_value, count(*) > count("gr_liv_area") AS has_missing, coalesce(bool_and("gr_liv_area" = floor("gr_liv_area")), true) AS is_integral FROM homes
UNION ALL
SELECT 'mas_vnr_area' AS column_name, count(*)::BIGINT AS rows, min("mas_vnr_area")::DOUBLE AS min_value, max("mas_vnr_area")::DOUBLE AS max_value, count(*) > count("mas_vnr_area") AS has_missing, coalesce(bool_and("mas_vnr_area" = floor("mas_vnr_area")), true) AS is_integral FROM homes
UNION ALL
SELECT 'bsmt_fin_sf1' AS column_name, count(*)::BIGINT AS rows, min("bsmt_fin_sf1")::DOUBLE AS min_value, max("bsmt_fin_sf1")::DOUBLE AS max_value, count(*) > count("bsmt_fin_sf1") AS has_missing, coalesce(bool_and("bsmt_fin_sf1" = floor("bsmt_fin_sf1")), true) AS is_integral FROM homes
UNION ALL
SELECT 'bsmt_fin_sf2' AS column_name, count(*)::BIGINT AS rows, min("bsmt_fin_sf2")::DOUBLE AS min_value, max("bsmt_fin_sf2")::DOUBLE AS max_value, count(*) > count("bsmt_fin_sf2") AS has_missing, coalesce(bool_and("bsmt_fin_sf2" = floor("bsmt_fin_sf2")), true) AS is_integral FROM homes
UNION ALL
SELECT 'bsmt_unf_sf' AS column_name, count(*)::BIGINT AS rows, min("bsmt_unf_sf")::DOUBLE AS min_value, max("bsmt_unf_sf")::DOUBLE AS max_value, count(*) > count("bsmt_unf_sf") AS has_missing, coalesce(bool_and("bsmt_unf_sf" = floor("bsmt_unf_sf")), true) AS is_integral FROM homes
UNION ALL
SELECT 'total_bsmt_sf' AS column_name, count(*)::BIGINT AS rows, min("total_bsmt_sf")::DOUBLE AS min_value, max("total_bsmt_sf")::DOUBLE AS max_value, count(*) > count("total_bsmt_sf") AS has_missing, coalesce(bool_and("total_bsmt_sf" = floor("total_bsmt_sf")), true) AS is_integral FROM homes
UNION ALL
SELECT 'bsmt_full_bath' AS column_name, count(*)::BIGINT AS rows, min("bsmt_full_bath")::DOUBLE AS min_value, max("bsmt_full_bath")::DOUBLE AS max_value, count(*) > count("bsmt_full_bath") AS has_missing, coalesce(bool_and("bsmt_full_bath" = floor("bsmt_full_bath")), true) AS is_integral FROM homes
UNION ALL
SELECT 'bsmt_half_bath' AS column_name, count(*)::BIGINT AS rows, min("bsmt_half_bath")::DOUBLE AS min_value, max("bsmt_half_bath")::DOUBLE AS max_value, count(*) > count("bsmt_half_bath") AS has_missing, coalesce(bool_and("bsmt_half_bath" = floor("bsmt_half_bath")), true) AS is_integral FROM homes
UNION ALL
SELECT 'full_bath' AS column_name, count(*)::BIGINT AS rows, min("full_bath")::DOUBLE AS min_value, max("full_bath")::DOUBLE AS max_value, count(*) > count("full_bath") AS has_missing, coalesce(bool_and("full_bath" = floor("full_bath")), true) AS is_integral FROM homes
UNION ALL
SELECT 'half_bath' AS column_name, count(*)::BIGINT AS rows, min("half_bath")::DOUBLE AS min_value, max("half_bath")::DOUBLE AS max_value, count(*) > count("half_bath") AS has_missing, coalesce(bool_and("half_bath" = floor("half_bath")), true) AS is_integral FROM homes
UNION ALL
SELECT 'kitchen_abv_gr' AS column_name, count(*)::BIGINT AS rows, min("kitchen_abv_gr")::DOUBLE AS min_value, max("kitchen_abv_gr")::DOUBLE AS max_value, count(*) > count("kitchen_abv_gr") AS has_missing, coalesce(bool_and("kitchen_abv_gr" = floor("kitchen_abv_gr")), true) AS is_integral FROM homes
UNION ALL
SELECT 'tot_rms_abv_grd' AS column_name, count(*)::BIGINT AS rows, min("tot_rms_abv_grd")::DOUBLE AS min_value, max("tot_rms_abv_grd")::DOUBLE AS max_value, count(*) > count("tot_rms_abv_grd") AS has_missing, coalesce(bool_and("tot_rms_abv_grd" = floor("tot_rms_abv_grd")), true) AS is_integral FROM homes
UNION ALL
SELECT 'fireplaces' AS column_name, count(*)::BIGINT AS rows, min("fireplaces")::DOUBLE AS min_value, max("fireplaces")::DOUBLE AS max_value, count(*) > count("fireplaces") AS has_missing, coalesce(bool_and("fireplaces" = floor("fireplaces")), true) AS is_integral FROM homes
UNION ALL
SELECT 'garage_yr_blt' AS column_name, count(*)::BIGINT AS rows, min("garage_yr_blt")::DOUBLE AS min_value, max("garage_yr_blt")::DOUBLE AS max_value, count(*) > count("garage_yr_blt") AS has_missing, coalesce(bool_and("garage_yr_blt" = floor("garage_yr_blt")), true) AS is_integral FROM homes
UNION ALL
SELECT 'garage_cars' AS column_name, count(*)::BIGINT AS rows, min("garage_cars")::DOUBLE AS min_value, max("garage_cars")::DOUBLE AS max_value, count(*) > count("garage_cars") AS has_missing, coalesce(bool_and("garage_cars" = floor("garage_cars")), true) AS is_integral FROM homes
UNION ALL
SELECT 'garage_area' AS column_name, count(*)::BIGINT AS rows, min("garage_area")::DOUBLE AS min_value, max("garage_area")::DOUBLE AS max_value, count(*) > count("garage_area") AS has_missing, coalesce(bool_and("garage_area" = floor("garage_area")), true) AS is_integral FROM homes
UNION ALL
SELECT 'wood_deck_sf' AS column_name, count(*)::BIGINT AS rows, min("wood_deck_sf")::DOUBLE AS min_value, max("wood_deck_sf")::DOUBLE AS max_value, count(*) > count("wood_deck_sf") AS has_missing, coalesce(bool_and("wood_deck_sf" = floor("wood_deck_sf")), true) AS is_integral FROM homes
UNION ALL
SELECT 'open_porch_sf' AS column_name, count(*)::BIGINT AS rows, min("open_porch_sf")::DOUBLE AS min_value, max("open_porch_sf")::DOUBLE AS max_value, count(*) > count("open_porch_sf") AS has_missing, coalesce(bool_and("open_porch_sf" = floor("open_porch_sf")), true) AS is_integral FROM homes
UNION ALL
SELECT 'enclosed_porch' AS column_name, count(*)::BIGINT AS rows, min("enclosed_porch")::DOUBLE AS min_value, max("enclosed_porch")::DOUBLE AS max_value, count(*) > count("enclosed_porch") AS has_missing, coalesce(bool_and("enclosed_porch" = floor("enclosed_porch")), true) AS is_integral FROM homes
UNION ALL
SELECT 'three_ssn_porch' AS column_name, count(*)::BIGINT AS rows, min("three_ssn_porch")::DOUBLE AS min_value, max("three_ssn_porch")::DOUBLE AS max_value, count(*) > count("three_ssn_porch") AS has_missing, coalesce(bool_and("three_ssn_porch" = floor("three_ssn_porch")), true) AS is_integral FROM homes
UNION ALL
SELECT 'screen_porch' AS column_name, count(*)::BIGINT AS rows, min("screen_porch")::DOUBLE AS min_value, max("screen_porch")::DOUBLE AS max_value, count(*) > count("screen_porch") AS has_missing, coalesce(bool_and("screen_porch" = floor("screen_porch")), true) AS is_integral FROM homes
UNION ALL
SELECT 'pool_area' AS column_name, count(*)::BIGINT AS rows, min("pool_area")::DOUBLE AS min_value, max("pool_area")::DOUBLE AS max_value, count(*) > count("pool_area") AS has_missing, coalesce(bool_and("pool_area" = floor("pool_area")), true) AS is_integral FROM homes
UNION ALL
SELECT 'misc_val' AS column_name, count(*)::BIGINT AS rows, min("misc_val")::DOUBLE AS min_value, max("misc_val")::DOUBLE AS max_value, count(*) > count("misc_val") AS has_missing, coalesce(bool_and("misc_val" = floor("misc_val")), true) AS is_integral FROM homes
UNION ALL
SELECT 'mo_sold' AS column_name, count(*)::BIGINT AS rows, min("mo_sold")::DOUBLE AS min_value, max("mo_sold")::DOUBLE AS max_value, count(*) > count("mo_sold") AS has_missing, coalesce(bool_and("mo_sold" = floor("mo_sold")), true) AS is_integral FROM homes
UNION ALL
SELECT 'yr_sold' AS column_name, count(*)::BIGINT AS rows, min("yr_sold")::DOUBLE AS min_value, max("yr_sold")::DOUBLE AS max_value, count(*) > count("yr_sold") AS has_missing, coalesce(bool_and("yr_sold" = floor("yr_sold")), true) AS is_integral FROM homes
UNION ALL
SELECT 'sale_price' AS column_name, count(*)::BIGINT AS rows, min("sale_price")::DOUBLE AS min_value, max("sale_price")::DOUBLE AS max_value, count(*) > count("sale_price") AS has_missing, coalesce(bool_and("sale_price" = floor("sale_price")), true) AS is_integral FROM homes
