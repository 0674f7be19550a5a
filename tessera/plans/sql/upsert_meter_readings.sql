SELECT building_id, meter, "timestamp", meter_reading, received_at FROM r
