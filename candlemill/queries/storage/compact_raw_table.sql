SELECT *, count(*) OVER (PARTITION BY sym, s) AS copies
FROM raw_bars
WHERE {is_complete} {greatest_version}
