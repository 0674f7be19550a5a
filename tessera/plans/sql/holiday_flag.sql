SELECT row_id,
       CASE WHEN CAST("timestamp" AS DATE) IN (SELECT holiday_date FROM holidays WHERE country = 'US')
            THEN 1 ELSE 0 END AS is_holiday
FROM forecast_requests
