SELECT z.building_id, z.last_zero,
       (SELECT count(*) FROM r WHERE r.building_id = z.building_id AND r.meter = 0
          AND r."timestamp" <= z.last_zero)::BIGINT AS flagged_rows
FROM last_zero z
