-- Shared prefix: homes with missing values filled from training statistics.
WITH filled AS (
  SELECT h.* REPLACE (
    coalesce(alley, 'None') AS alley, coalesce(utilities, 'None') AS utilities,
    coalesce(mas_vnr_type, 'None') AS mas_vnr_type, coalesce(bsmt_qual, 'None') AS bsmt_qual,
    coalesce(bsmt_cond, 'None') AS bsmt_cond, coalesce(bsmt_exposure, 'None') AS bsmt_exposure,
    coalesce(bsmt_fin_type1, 'None') AS bsmt_fin_type1, coalesce(bsmt_fin_type2, 'None') AS bsmt_fin_type2,
    coalesce(electrical, 'None') AS electrical, coalesce(fireplace_qu, 'None') AS fireplace_qu,
    coalesce(garage_type, 'None') AS garage_type, coalesce(garage_finish, 'None') AS garage_finish,
    coalesce(garage_qual, 'None') AS garage_qual, coalesce(garage_cond, 'None') AS garage_cond,
    coalesce(pool_qc, 'None') AS pool_qc, coalesce(fence, 'None') AS fence,
    coalesce(misc_feature, 'None') AS misc_feature,
    coalesce(mas_vnr_area, 0) AS mas_vnr_area, coalesce(bsmt_fin_sf1, 0) AS bsmt_fin_sf1,
    coalesce(bsmt_fin_sf2, 0) AS bsmt_fin_sf2, coalesce(bsmt_unf_sf, 0) AS bsmt_unf_sf,
    coalesce(total_bsmt_sf, 0) AS total_bsmt_sf, coalesce(bsmt_full_bath, 0) AS bsmt_full_bath,
    coalesce(bsmt_half_bath, 0) AS bsmt_half_bath, coalesce(garage_yr_blt, 0) AS garage_yr_blt,
    coalesce(garage_cars, 0) AS garage_cars, coalesce(garage_area, 0) AS garage_area,
    coalesce(ms_zoning, (SELECT v FROM (SELECT ms_zoning AS v, count(*) AS n FROM homes WHERE sale_price IS NOT NULL AND ms_zoning IS NOT NULL GROUP BY 1 ORDER BY n DESC, v COLLATE "C" LIMIT 1))) AS ms_zoning,
    coalesce(exterior1st, (SELECT v FROM (SELECT exterior1st AS v, count(*) AS n FROM homes WHERE sale_price IS NOT NULL AND exterior1st IS NOT NULL GROUP BY 1 ORDER BY n DESC, v COLLATE "C" LIMIT 1))) AS exterior1st,
    coalesce(exterior2nd, (SELECT v FROM (SELECT exterior2nd AS v, count(*) AS n FROM homes WHERE sale_price IS NOT NULL AND exterior2nd IS NOT NULL GROUP BY 1 ORDER BY n DESC, v COLLATE "C" LIMIT 1))) AS exterior2nd,
    coalesce(kitchen_qual, (SELECT v FROM (SELECT kitchen_qual AS v, count(*) AS n FROM homes WHERE sale_price IS NOT NULL AND kitchen_qual IS NOT NULL GROUP BY 1 ORDER BY n DESC, v COLLATE "C" LIMIT 1))) AS kitchen_qual,
    coalesce(sale_type, (SELECT v FROM (SELECT sale_type AS v, count(*) AS n FROM homes WHERE sale_price IS NOT NULL AND sale_type IS NOT NULL GROUP BY 1 ORDER BY n DESC, v COLLATE "C" LIMIT 1))) AS sale_type,
    coalesce(functional, (SELECT v FROM (SELECT functional AS v, count(*) AS n FROM homes WHERE sale_price IS NOT NULL AND functional IS NOT NULL GROUP BY 1 ORDER BY n DESC, v COLLATE "C" LIMIT 1))) AS functional,
    coalesce(lot_frontage, (SELECT avg(lot_frontage) FROM homes WHERE sale_price IS NOT NULL)) AS lot_frontage)
  FROM homes h
)
