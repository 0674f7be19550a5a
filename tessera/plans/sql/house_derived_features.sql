SELECT id, (year_built + year_remod_add)::INTEGER AS "YrBltAndRemod",
       (total_bsmt_sf + first_flr_sf + second_flr_sf)::DOUBLE AS "TotalSF",
       (bsmt_fin_sf1 + bsmt_fin_sf2 + first_flr_sf + second_flr_sf)::DOUBLE AS "Total_sqr_footage",
       (full_bath + 0.5 * half_bath + bsmt_full_bath + 0.5 * bsmt_half_bath)::DOUBLE AS "Total_Bathrooms",
       (open_porch_sf + three_ssn_porch + enclosed_porch + screen_porch + wood_deck_sf)::INTEGER AS "Total_porch_sf",
       CASE WHEN pool_area > 0 THEN 1 ELSE 0 END AS haspool,
       CASE WHEN second_flr_sf > 0 THEN 1 ELSE 0 END AS has2ndfloor,
       CASE WHEN garage_area > 0 THEN 1 ELSE 0 END AS hasgarage,
       CASE WHEN total_bsmt_sf > 0 THEN 1 ELSE 0 END AS hasbsmt,
       CASE WHEN fireplaces > 0 THEN 1 ELSE 0 END AS hasfireplace
FROM filled
