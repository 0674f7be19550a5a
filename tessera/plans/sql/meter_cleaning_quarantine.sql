SELECT building_id, meter, "timestamp", meter_reading, zero_flag, bound_flag, run_flag FROM flags
WHERE zero_flag = 1 OR bound_flag = 1 OR run_flag = 1
