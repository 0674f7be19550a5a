SELECT sample_id, "group", pred, month, day, hour FROM s WHERE pred <> "group"
