SELECT column_name, skew FROM (
SELECT 'ms_sub_class' AS column_name, avg(power("ms_sub_class"::DOUBLE - m, 3)) / power(avg(power("ms_sub_class"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("ms_sub_class"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("ms_sub_class"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'lot_frontage' AS column_name, avg(power("lot_frontage"::DOUBLE - m, 3)) / power(avg(power("lot_frontage"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("lot_frontage"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("lot_frontage"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'lot_area' AS column_name, avg(power("lot_area"::DOUBLE - m, 3)) / power(avg(power("lot_area"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("lot_area"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("lot_area"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'overall_qual' AS column_name, avg(power("overall_qual"::DOUBLE - m, 3)) / power(avg(power("overall_qual"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("overall_qual"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("overall_qual"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'overall_cond' AS column_name, avg(power("overall_cond"::DOUBLE - m, 3)) / power(avg(power("overall_cond"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("overall_cond"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("overall_cond"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'year_built' AS column_name, avg(power("year_built"::DOUBLE - m, 3)) / power(avg(power("year_built"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("year_built"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("year_built"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'year_remod_add' AS column_name, avg(power("year_remod_add"::DOUBLE - m, 3)) / power(avg(power("year_remod_add"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("year_remod_add"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("year_remod_add"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'first_flr_sf' AS column_name, avg(power("first_flr_sf"::DOUBLE - m, 3)) / power(avg(power("first_flr_sf"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("first_flr_sf"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("first_flr_sf"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'second_flr_sf' AS column_name, avg(power("second_flr_sf"::DOUBLE - m, 3)) / power(avg(power("second_flr_sf"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("second_flr_sf"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("second_flr_sf"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'low_qual_fin_sf' AS column_name, avg(power("low_qual_fin_sf"::DOUBLE - m, 3)) / power(avg(power("low_qual_fin_sf"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("low_qual_fin_sf"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("low_qual_fin_sf"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'gr_liv_area' AS column_name, avg(power("gr_liv_area"::DOUBLE - m, 3)) / power(avg(power("gr_liv_area"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("gr_liv_area"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("gr_liv_area"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'mas_vnr_area' AS column_name, avg(power("mas_vnr_area"::DOUBLE - m, 3)) / power(avg(power("mas_vnr_area"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("mas_vnr_area"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("mas_vnr_area"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'bsmt_fin_sf1' AS column_name, avg(power("bsmt_fin_sf1"::DOUBLE - m, 3)) / power(avg(power("bsmt_fin_sf1"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("bsmt_fin_sf1"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("bsmt_fin_sf1"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'bsmt_fin_sf2' AS column_name, avg(power("bsmt_fin_sf2"::DOUBLE - m, 3)) / power(avg(power("bsmt_fin_sf2"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("bsmt_fin_sf2"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("bsmt_fin_sf2"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'bsmt_unf_sf' AS column_name, avg(power("bsmt_unf_sf"::DOUBLE - m, 3)) / power(avg(power("bsmt_unf_sf"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("bsmt_unf_sf"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("bsmt_unf_sf"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'total_bsmt_sf' AS column_name, avg(power("total_bsmt_sf"::DOUBLE - m, 3)) / power(avg(power("total_bsmt_sf"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("total_bsmt_sf"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("total_bsmt_sf"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'bsmt_full_bath' AS column_name, avg(power("bsmt_full_bath"::DOUBLE - m, 3)) / power(avg(power("bsmt_full_bath"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("bsmt_full_bath"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("bsmt_full_bath"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'bsmt_half_bath' AS column_name, avg(power("bsmt_half_bath"::DOUBLE - m, 3)) / power(avg(power("bsmt_half_bath"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("bsmt_half_bath"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("bsmt_half_bath"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'full_bath' AS column_name, avg(power("full_bath"::DOUBLE - m, 3)) / power(avg(power("full_bath"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("full_bath"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("full_bath"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'half_bath' AS column_name, avg(power("half_bath"::DOUBLE - m, 3)) / power(avg(power("half_bath"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("half_bath"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("half_bath"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'kitchen_abv_gr' AS column_name, avg(power("kitchen_abv_gr"::DOUBLE - m, 3)) / power(avg(power("kitchen_abv_gr"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("kitchen_abv_gr"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("kitchen_abv_gr"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'tot_rms_abv_grd' AS column_name, avg(power("tot_rms_abv_grd"::DOUBLE - m, 3)) / power(avg(power("tot_rms_abv_grd"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("tot_rms_abv_grd"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("tot_rms_abv_grd"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'fireplaces' AS column_name, avg(power("fireplaces"::DOUBLE - m, 3)) / power(avg(power("fireplaces"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("fireplaces"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("fireplaces"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'garage_yr_blt' AS column_name, avg(power("garage_yr_blt"::DOUBLE - m, 3)) / power(avg(power("garage_yr_blt"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("garage_yr_blt"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("garage_yr_blt"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'garage_cars' AS column_name, avg(power("garage_cars"::DOUBLE - m, 3)) / power(avg(power("garage_cars"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("garage_cars"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("garage_cars"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'garage_area' AS column_name, avg(power("garage_area"::DOUBLE - m, 3)) / power(avg(power("garage_area"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("garage_area"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("garage_area"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'wood_deck_sf' AS column_name, avg(power("wood_deck_sf"::DOUBLE - m, 3)) / power(avg(power("wood_deck_sf"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("wood_deck_sf"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("wood_deck_sf"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'open_porch_sf' AS column_name, avg(power("open_porch_sf"::DOUBLE - m, 3)) / power(avg(power("open_porch_sf"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("open_porch_sf"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("open_porch_sf"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'enclosed_porch' AS column_name, avg(power("enclosed_porch"::DOUBLE - m, 3)) / power(avg(power("enclosed_porch"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("enclosed_porch"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("enclosed_porch"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'three_ssn_porch' AS column_name, avg(power("three_ssn_porch"::DOUBLE - m, 3)) / power(avg(power("three_ssn_porch"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("three_ssn_porch"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("three_ssn_porch"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'screen_porch' AS column_name, avg(power("screen_porch"::DOUBLE - m, 3)) / power(avg(power("screen_porch"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("screen_porch"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("screen_porch"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'pool_area' AS column_name, avg(power("pool_area"::DOUBLE - m, 3)) / power(avg(power("pool_area"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("pool_area"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("pool_area"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'misc_val' AS column_name, avg(power("misc_val"::DOUBLE - m, 3)) / power(avg(power("misc_val"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("misc_val"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("misc_val"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'mo_sold' AS column_name, avg(power("mo_sold"::DOUBLE - m, 3)) / power(avg(power("mo_sold"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("mo_sold"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("mo_sold"::DOUBLE) AS m FROM homes)
UNION ALL
SELECT 'yr_sold' AS column_name, avg(power("yr_sold"::DOUBLE - m, 3)) / power(avg(power("yr_sold"::DOUBLE - m, 2)), 1.5) AS skew, avg(power("yr_sold"::DOUBLE - m, 2)) AS v FROM homes, (SELECT avg("yr_sold"::DOUBLE) AS m FROM homes)
) WHERE v > 0 AND abs(skew) > 0.5
