SELECT count(*)::BIGINT AS rows, avg(CASE WHEN pred = "group" THEN 1.0 ELSE 0.0 END) AS accuracy FROM s
