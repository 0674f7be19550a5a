SELECT building_id, meter, "timestamp", meter_reading FROM flags
WHERE zero_flag = 0 AND bound_flag = 0 AND run_flag = 0
