SELECT building_id, meter, "timestamp",
       (row_number() OVER (ORDER BY "timestamp", building_id, meter) - 1)::BIGINT AS pos
FROM r
