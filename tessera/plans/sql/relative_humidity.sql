WITH w AS (SELECT DISTINCT * FROM weather)
SELECT site_id, "timestamp",
       100 * (6.11 * pow(10, 7.5 * dew_temperature / (237.3 + dew_temperature)))
           / (6.11 * pow(10, 7.5 * air_temperature / (237.3 + air_temperature))) AS relative_humidity
FROM w
