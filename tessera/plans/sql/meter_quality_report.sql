SELECT building_id, meter, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE meter_reading IS NULL)::BIGINT AS null_readings,
       sum(zero_flag)::BIGINT AS zero_flagged, sum(bound_flag)::BIGINT AS bound_flagged,
       sum(run_flag)::BIGINT AS run_flagged,
       count(*) FILTER (WHERE zero_flag = 0 AND bound_flag = 0 AND run_flag = 0)::BIGINT AS kept
FROM flags GROUP BY building_id, meter
