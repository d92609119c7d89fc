CASE sign(round(Diff, 3)) WHEN 1 THEN 'up' WHEN -1 THEN 'down' END AS direction
