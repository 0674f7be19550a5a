WITH w AS (SELECT DISTINCT site_id, "timestamp" FROM weather)
SELECT w.site_id, w."timestamp",
       CASE WHEN EXISTS (SELECT 1 FROM sites s JOIN holidays h ON h.country = s.country
                         WHERE s.site_id = w.site_id AND h.holiday_date = CAST(w."timestamp" AS DATE))
            THEN 1 ELSE 0 END AS is_holiday
FROM w
