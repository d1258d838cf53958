SELECT playerID, inducted, CASE WHEN inducted = 'Y' THEN 1.0 ELSE 0.0 END AS label FROM nominations
