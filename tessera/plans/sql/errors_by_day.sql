SELECT "group", month, day, count(*)::BIGINT AS errors FROM s WHERE pred <> "group" GROUP BY ALL
