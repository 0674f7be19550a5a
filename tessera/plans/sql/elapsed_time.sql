WITH t AS (SELECT min("timestamp") AS t0 FROM forecast_requests),
e AS (
  SELECT row_id, dayofyear("timestamp")::INTEGER AS day_of_year,
         floor(epoch("timestamp" - t0) / 3600)::BIGINT AS hours_since
  FROM forecast_requests, t
)
SELECT row_id, day_of_year, hours_since, (hours_since // 24)::BIGINT AS days_since,
       (hours_since // 24 // 7)::BIGINT AS weeks_since
FROM e
