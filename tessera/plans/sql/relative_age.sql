SELECT building_id, ((SELECT max(year_built) FROM buildings) - year_built + 1)::DOUBLE AS age
FROM buildings
