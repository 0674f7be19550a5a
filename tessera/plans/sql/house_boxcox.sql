SELECT id,
       CASE WHEN misc_val > -1 THEN (power(1 + misc_val::DOUBLE, 0.1) - 1) / 0.1 END AS misc_val,
       CASE WHEN pool_area > -1 THEN (power(1 + pool_area::DOUBLE, 0.1) - 1) / 0.1 END AS pool_area,
       CASE WHEN lot_area > -1 THEN (power(1 + lot_area::DOUBLE, 0.1) - 1) / 0.1 END AS lot_area,
       CASE WHEN low_qual_fin_sf > -1 THEN (power(1 + low_qual_fin_sf::DOUBLE, 0.1) - 1) / 0.1 END AS low_qual_fin_sf,
       CASE WHEN three_ssn_porch > -1 THEN (power(1 + three_ssn_porch::DOUBLE, 0.1) - 1) / 0.1 END AS three_ssn_porch,
       CASE WHEN kitchen_abv_gr > -1 THEN (power(1 + kitchen_abv_gr::DOUBLE, 0.1) - 1) / 0.1 END AS kitchen_abv_gr,
       CASE WHEN bsmt_fin_sf2 > -1 THEN (power(1 + bsmt_fin_sf2::DOUBLE, 0.1) - 1) / 0.1 END AS bsmt_fin_sf2,
       CASE WHEN enclosed_porch > -1 THEN (power(1 + enclosed_porch::DOUBLE, 0.1) - 1) / 0.1 END AS enclosed_porch,
       CASE WHEN screen_porch > -1 THEN (power(1 + screen_porch::DOUBLE, 0.1) - 1) / 0.1 END AS screen_porch,
       CASE WHEN bsmt_half_bath > -1 THEN (power(1 + bsmt_half_bath::DOUBLE, 0.1) - 1) / 0.1 END AS bsmt_half_bath,
       CASE WHEN mas_vnr_area > -1 THEN (power(1 + mas_vnr_area::DOUBLE, 0.1) - 1) / 0.1 END AS mas_vnr_area,
       CASE WHEN open_porch_sf > -1 THEN (power(1 + open_porch_sf::DOUBLE, 0.1) - 1) / 0.1 END AS open_porch_sf,
       CASE WHEN wood_deck_sf > -1 THEN (power(1 + wood_deck_sf::DOUBLE, 0.1) - 1) / 0.1 END AS wood_deck_sf,
       CASE WHEN lot_frontage > -1 THEN (power(1 + lot_frontage::DOUBLE, 0.1) - 1) / 0.1 END AS lot_frontage,
       CASE WHEN gr_liv_area > -1 THEN (power(1 + gr_liv_area::DOUBLE, 0.1) - 1) / 0.1 END AS gr_liv_area,
       CASE WHEN bsmt_fin_sf1 > -1 THEN (power(1 + bsmt_fin_sf1::DOUBLE, 0.1) - 1) / 0.1 END AS bsmt_fin_sf1,
       CASE WHEN bsmt_unf_sf > -1 THEN (power(1 + bsmt_unf_sf::DOUBLE, 0.1) - 1) / 0.1 END AS bsmt_unf_sf,
       CASE WHEN fireplaces > -1 THEN (power(1 + fireplaces::DOUBLE, 0.1) - 1) / 0.1 END AS fireplaces,
       CASE WHEN half_bath > -1 THEN (power(1 + half_bath::DOUBLE, 0.1) - 1) / 0.1 END AS half_bath,
       CASE WHEN total_bsmt_sf > -1 THEN (power(1 + total_bsmt_sf::DOUBLE, 0.1) - 1) / 0.1 END AS total_bsmt_sf,
       CASE WHEN bsmt_full_bath > -1 THEN (power(1 + bsmt_full_bath::DOUBLE, 0.1) - 1) / 0.1 END AS bsmt_full_bath,
       CASE WHEN overall_cond > -1 THEN (power(1 + overall_cond::DOUBLE, 0.1) - 1) / 0.1 END AS overall_cond,
       CASE WHEN year_built > -1 THEN (power(1 + year_built::DOUBLE, 0.1) - 1) / 0.1 END AS year_built,
       CASE WHEN garage_yr_blt > -1 THEN (power(1 + garage_yr_blt::DOUBLE, 0.1) - 1) / 0.1 END AS garage_yr_blt
FROM filled
