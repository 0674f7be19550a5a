SELECT r.building_id, r.meter, r."timestamp", r.meter_reading
FROM r LEFT JOIN zero_dates z ON r.building_id = z.building_id
WHERE NOT coalesce(r.meter = 0 AND r."timestamp" < z.zero_until, false)
