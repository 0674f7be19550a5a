SELECT id, exp(10.5 + 0.11 * overall_qual + 0.00042 * gr_liv_area + 0.004 * (year_built - 1970)
               + 0.06 * coalesce(garage_cars, 0)) AS sale_price
FROM homes WHERE sale_price IS NULL
