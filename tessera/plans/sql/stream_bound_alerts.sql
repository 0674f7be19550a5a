SELECT building_id, meter, "timestamp", meter_reading FROM bound WHERE bound_flag = 1
