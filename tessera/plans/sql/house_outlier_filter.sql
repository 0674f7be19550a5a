SELECT id, sale_price FROM (
  SELECT id, sale_price, row_number() OVER (ORDER BY id) - 1 AS pos
  FROM homes WHERE sale_price IS NOT NULL AND gr_liv_area < 4500)
WHERE pos NOT IN (30, 88, 462, 631, 1322)
