SELECT r.building_id, r.meter, r."timestamp", r.meter_reading, b.site_id, b.primary_use, b.square_feet
FROM r LEFT JOIN buildings b ON r.building_id = b.building_id
