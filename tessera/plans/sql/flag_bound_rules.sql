SELECT building_id, meter, "timestamp", bound_flag FROM bound
