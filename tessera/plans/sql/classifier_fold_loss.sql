SELECT (sample_id % 6)::INTEGER AS fold, count(*)::BIGINT AS rows,
       avg(-ln(greatest(CASE "group" WHEN 0 THEN "FehOne" WHEN 1 THEN "FevOne" ELSE "FedOne" END
                        / ("FehOne" + "FevOne" + "FedOne"), 1e-15))) AS log_loss
FROM f WHERE ("FehOne" + "FevOne" + "FedOne") IS NOT NULL AND ("FehOne" + "FevOne" + "FedOne") <> 0
GROUP BY 1
