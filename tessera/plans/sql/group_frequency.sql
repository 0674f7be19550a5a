SELECT building_id, meter, "timestamp",
       (count(*) OVER (PARTITION BY hour("timestamp")))::BIGINT AS hour_count
FROM r
