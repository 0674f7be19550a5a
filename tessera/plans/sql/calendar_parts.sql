SELECT row_id, hour("timestamp")::INTEGER AS hour, day("timestamp")::INTEGER AS day,
       (isodow("timestamp") - 1)::INTEGER AS weekday, month("timestamp")::INTEGER AS month
FROM forecast_requests
